-- Rows per indicator value of every club and country level seen in the model table ({{model_table}}).
WITH m AS ({{model_table}}),
l AS (SELECT 'club' AS "column", club AS value FROM m UNION ALL SELECT 'country', country FROM m),
total AS (SELECT CAST(count(*) AS BIGINT) AS n FROM m),
c AS (SELECT "column", value AS level, CAST(count(*) AS BIGINT) AS ones FROM l WHERE value IS NOT NULL GROUP BY "column", value)
SELECT "column", level, 1 AS value, ones AS rows FROM c
UNION ALL
SELECT "column", level, 0 AS value, total.n - ones AS rows FROM c, total WHERE total.n - ones > 0
