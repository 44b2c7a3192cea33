-- Competitions per raw category and months between event date and listing month.  Views: raw_tables.
WITH c AS (
    SELECT DISTINCT ON (competition_id) competition_id, year, month, event, category_raw FROM raw_tables),
d AS (
    SELECT category_raw, year, month,
        CASE WHEN regexp_matches(split_part(event, ' - ', 1), '^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$')
             THEN CAST(try_strptime(split_part(event, ' - ', 1), '%d.%m.%Y') AS DATE) END AS event_date
    FROM c)
SELECT category_raw,
    CAST((year * 12 + month) - (year(event_date) * 12 + month(event_date)) AS INTEGER) AS lag_months,
    CAST(count(*) AS BIGINT) AS competitions
FROM d GROUP BY ALL
