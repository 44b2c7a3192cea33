-- Distinct model rows with the number of history rows each stands for ({{model_rows}}).
SELECT *, CAST(count(*) AS BIGINT) AS count FROM ({{model_rows}}) GROUP BY ALL
