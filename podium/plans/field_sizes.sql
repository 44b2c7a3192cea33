-- Ranked entries per header-accepted results table ({{ranked_rows}}).
SELECT competition_id, CAST(count(*) AS BIGINT) AS n FROM ({{ranked_rows}}) GROUP BY competition_id
