-- Final-credit rate and rows per non-null club of the model table ({{model_table}}).
SELECT club, avg(label) AS rate, CAST(count(*) AS BIGINT) AS rows FROM ({{model_table}}) WHERE club IS NOT NULL GROUP BY club
