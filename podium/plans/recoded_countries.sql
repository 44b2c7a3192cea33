-- Unified country codes of the compiled rows, rare countries as Other ({{compiled_results}}).
WITH c AS (SELECT competition_id, row_pos,
    CASE country WHEN 'SK' THEN 'SVK' WHEN 'PL' THEN 'POL' WHEN 'D' THEN 'GER' WHEN 'A' THEN 'AUT'
                 WHEN 'H' THEN 'HUN' ELSE country END AS country FROM ({{compiled_results}}))
SELECT competition_id, row_pos,
    CASE WHEN country IN ('UKR', 'LTU', 'SLO', 'XXX', 'RUS', 'FRA', 'I', 'ROM', 'CRO', 'RO', 'CR', 'CK')
         THEN 'Other' ELSE country END AS country
FROM c
