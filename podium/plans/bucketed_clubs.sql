-- Clubs with fewer than 100 history rows as Other, null a value of its own ({{compiled_results}}).
SELECT competition_id, row_pos,
    CASE WHEN count(*) OVER (PARTITION BY club) < 100 THEN 'Other' ELSE club END AS club
FROM ({{compiled_results}}) WHERE couple IS NOT NULL AND event_date IS NOT NULL
