-- Row and column counts of the model table ({{model_table}}).
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(15 AS BIGINT) AS columns FROM ({{model_table}})
