-- Validated rows and distinct competitions per listing month ({{validated_rows}}).
SELECT year, month, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT competition_id) AS BIGINT) AS competitions
FROM ({{validated_rows}}) GROUP BY year, month
