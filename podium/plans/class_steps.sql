-- Each couple's classes per discipline with first and last dates, results and order of entry ({{compiled_results}}).
WITH c AS (
    SELECT couple, discipline, skill_class, min(event_date) AS first_date, max(event_date) AS last_date,
           CAST(count(*) AS BIGINT) AS results
    FROM ({{compiled_results}}) WHERE couple IS NOT NULL AND event_date IS NOT NULL
    GROUP BY couple, discipline, skill_class)
SELECT couple, discipline, skill_class,
    CAST(row_number() OVER (PARTITION BY couple, discipline ORDER BY first_date, skill_class NULLS LAST) AS INTEGER)
        AS step,
    first_date, last_date, results
FROM c
