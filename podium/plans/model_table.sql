-- The 15-column modelling table: distinct model rows that pass the validity filter ({{model_rows}}).
SELECT DISTINCT * FROM ({{model_rows}}) WHERE points_before >= 0 AND n > 2
