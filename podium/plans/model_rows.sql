-- The 15 model columns of every history row, before deduplication ({{compiled_results}}).
-- History: couple, class and discipline, ordered by date, competition, row.
WITH c AS ({{compiled_results}}),
h AS (SELECT * FROM c WHERE couple IS NOT NULL AND event_date IS NOT NULL),
f AS (
    SELECT *,
        CAST(row_number() OVER w AS BIGINT) AS seq,
        CAST(row_number() OVER w = 1 AS INTEGER) AS first_in_class,
        coalesce(sum(obtained_points) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            / row_number() OVER w AS avg_points,
        coalesce(sum(obtained_final) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            / row_number() OVER w AS avg_finals,
        coalesce(sum(rank) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            / row_number() OVER w AS avg_rank,
        CAST(row_number() OVER w - 1 AS BIGINT) AS participations,
        CAST(event_date - min(event_date) OVER (PARTITION BY couple, skill_class, discipline) AS BIGINT)
            AS days_in_class,
        CAST(event_date - min(event_date) OVER (PARTITION BY couple, discipline) AS BIGINT) AS days_since_first
    FROM h WINDOW w AS (PARTITION BY couple, skill_class, discipline ORDER BY event_date, competition_id, row_pos)),
lastday AS (
    SELECT couple, skill_class, discipline,
           arg_max(participations, [epoch(event_date)::BIGINT, -competition_id, -row_pos]) AS lp,
           arg_max(days_in_class, [epoch(event_date)::BIGINT, -competition_id, -row_pos]) AS ld
    FROM f GROUP BY couple, skill_class, discipline),
p AS (
    SELECT f.*, coalesce(l.lp, 0) AS prev_participations, coalesce(l.ld, 0) AS days_in_prev_class
    FROM f LEFT JOIN lastday AS l
      ON l.couple = f.couple AND l.discipline = f.discipline
     AND l.skill_class = CASE f.skill_class WHEN 'D' THEN 'E' WHEN 'C' THEN 'D' WHEN 'B' THEN 'C'
                                            WHEN 'A' THEN 'B' END),
r AS (
    SELECT * REPLACE (
        CASE WHEN (CASE country WHEN 'SK' THEN 'SVK' WHEN 'PL' THEN 'POL' WHEN 'D' THEN 'GER' WHEN 'A' THEN 'AUT'
                                WHEN 'H' THEN 'HUN' ELSE country END)
                  IN ('UKR', 'LTU', 'SLO', 'XXX', 'RUS', 'FRA', 'I', 'ROM', 'CRO', 'RO', 'CR', 'CK') THEN 'Other'
             ELSE (CASE country WHEN 'SK' THEN 'SVK' WHEN 'PL' THEN 'POL' WHEN 'D' THEN 'GER' WHEN 'A' THEN 'AUT'
                                WHEN 'H' THEN 'HUN' ELSE country END) END AS country,
        CASE WHEN count(*) OVER (PARTITION BY club) < 100 THEN 'Other' ELSE club END AS club)
    FROM p)
SELECT label, n, country, club, points_before, finals_before, first_in_class, avg_points, avg_finals,
       participations, days_in_class, days_since_first, prev_participations, days_in_prev_class, avg_rank
FROM r
