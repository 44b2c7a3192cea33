-- Distinct non-null clubs per event and unified category of the compiled rows ({{compiled_results}}).
SELECT event, category, CAST(count(DISTINCT club) AS BIGINT) AS unique_clubs
FROM ({{compiled_results}}) GROUP BY event, category
