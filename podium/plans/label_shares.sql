-- Rows and share of rows with and without the final credit ({{model_table}}).
SELECT CASE label WHEN 0 THEN 'No' WHEN 1 THEN 'Yes' ELSE CAST(label AS VARCHAR) END AS outcome,
       CAST(count(*) AS BIGINT) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM ({{model_table}}) GROUP BY label
