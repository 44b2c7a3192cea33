-- History features of compiled rows with a couple and a date ({{compiled_results}}).
-- History: couple, class and discipline, ordered by date, competition, row.
SELECT *,
    CAST(row_number() OVER w AS BIGINT) AS seq,
    CAST(coalesce(lag(obtained_points) OVER w, 0) AS BIGINT) AS prev_points,
    CAST(coalesce(lag(obtained_final) OVER w, 0) AS INTEGER) AS prev_final,
    CAST(coalesce(lag(rank) OVER w, 0) AS BIGINT) AS prev_rank,
    CAST(row_number() OVER w = 1 AS INTEGER) AS first_in_class,
    coalesce(sum(obtained_points) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        / row_number() OVER w AS avg_points,
    coalesce(sum(obtained_final) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
        / row_number() OVER w AS avg_finals,
    coalesce(sum(rank) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) / row_number() OVER w AS avg_rank,
    CAST(row_number() OVER w - 1 AS BIGINT) AS participations,
    CAST(event_date - min(event_date) OVER (PARTITION BY couple, skill_class, discipline) AS BIGINT) AS days_in_class,
    CAST(event_date - min(event_date) OVER (PARTITION BY couple, discipline) AS BIGINT) AS days_since_first
FROM ({{compiled_results}})
WHERE couple IS NOT NULL AND event_date IS NOT NULL
WINDOW w AS (PARTITION BY couple, skill_class, discipline ORDER BY event_date, competition_id, row_pos)
