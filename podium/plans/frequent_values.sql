-- The five most frequent values of club, country and the first-in-class flag ({{model_table}}).
WITH m AS ({{model_table}}),
l AS (SELECT 'club' AS "column", club AS value FROM m UNION ALL SELECT 'country', country FROM m
      UNION ALL SELECT 'first_in_class', CAST(first_in_class AS VARCHAR) FROM m),
c AS (SELECT "column", value, CAST(count(*) AS BIGINT) AS rows FROM l WHERE value IS NOT NULL GROUP BY "column", value),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY "column" ORDER BY rows DESC, value) AS INTEGER) AS rank FROM c)
SELECT "column", rank, value, rows FROM r WHERE rank <= 5
