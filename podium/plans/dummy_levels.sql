-- Ones per club and country dummy, the first level in code-point order dropped ({{model_table}}).
WITH m AS ({{model_table}}),
l AS (SELECT 'club' AS "column", club AS value FROM m UNION ALL SELECT 'country', country FROM m),
c AS (SELECT "column", value AS level, CAST(count(*) AS BIGINT) AS ones FROM l WHERE value IS NOT NULL GROUP BY "column", value)
SELECT "column", level, ones FROM (SELECT *, row_number() OVER (PARTITION BY "column" ORDER BY level) AS k FROM c) WHERE k > 1
