-- Final-credit rate and rows per non-null recoded country of the model table ({{model_table}}).
SELECT country, avg(label) AS rate, CAST(count(*) AS BIGINT) AS rows
FROM ({{model_table}}) WHERE country IS NOT NULL GROUP BY country
