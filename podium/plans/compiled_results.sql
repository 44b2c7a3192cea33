-- Typed, labelled results from the validated rows ({{validated_rows}}).
-- Views: rule_bands.  Rows whose gained, totals or rank cells do not convert
-- are left out; finalists follow the seed-and-link recurrence in row order.
WITH v AS ({{validated_rows}}),
p AS (
    SELECT *,
        CASE WHEN regexp_matches(trim(replace(gained_raw, '(F)', '')), '^[+-]?[0-9]+$')
             THEN TRY_CAST(trim(replace(gained_raw, '(F)', '')) AS BIGINT) END AS obtained_points,
        CASE WHEN regexp_matches(total_raw, '\(F[0-9]+\)')
             THEN TRY_CAST(regexp_extract(total_raw, '\(F([0-9]+)\)', 1) AS BIGINT) END AS finals_after_p,
        CASE WHEN regexp_matches(trim(regexp_replace(total_raw, '\(F[0-9]+\)', '', 'g')), '^[+-]?[0-9]+$')
             THEN TRY_CAST(trim(regexp_replace(total_raw, '\(F[0-9]+\)', '', 'g')) AS BIGINT) END AS points_after_p,
        CASE WHEN regexp_matches(trim(split_part(rank_raw, ' - ', 1)), '^[+-]?[0-9]+$')
             THEN TRY_CAST(trim(split_part(rank_raw, ' - ', 1)) AS BIGINT) END AS rank
    FROM v),
g AS (
    SELECT * EXCLUDE (finals_after_p, points_after_p),
        CAST(contains(gained_raw, 'F') AS INTEGER) AS obtained_final,
        points_after_p AS points_after, finals_after_p AS finals_after,
        CASE WHEN regexp_matches(club_raw, '^(.*) \(') THEN regexp_extract(club_raw, '^(.*) \(', 1) END AS club,
        CASE WHEN regexp_matches(club_raw, '^[^(]*\((.*)\)') THEN regexp_extract(club_raw, '^[^(]*\((.*)\)', 1) END
            AS country
    FROM p
    WHERE obtained_points IS NOT NULL AND finals_after_p IS NOT NULL AND points_after_p IS NOT NULL
      AND rank IS NOT NULL),
changes AS (
    SELECT *, CASE WHEN lag(rank) OVER w IS NOT DISTINCT FROM rank THEN 0 ELSE 1 END AS changed,
              lag(obtained_points) OVER w AS prev_points
    FROM g WINDOW w AS (PARTITION BY competition_id ORDER BY row_pos)),
runs AS (
    SELECT *, sum(changed) OVER (PARTITION BY competition_id ORDER BY row_pos
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM changes),
ties AS (
    SELECT *, count(*) OVER (PARTITION BY competition_id, run ORDER BY row_pos
                             ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS ties
    FROM runs),
marks AS (
    SELECT *,
        CASE WHEN obtained_final = 1 OR rank IN (1, 2, 3, 4) THEN 1
             WHEN coalesce(prev_points - obtained_points <= ties + 1, false) THEN NULL
             ELSE 0 END AS mark
    FROM ties),
fin AS (
    SELECT *, CAST(last_value(mark IGNORE NULLS) OVER (PARTITION BY competition_id ORDER BY row_pos
                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) AS finalist
    FROM marks),
clubs AS (SELECT event, category, count(DISTINCT club) AS unique_clubs FROM fin GROUP BY event, category),
banded AS (
    SELECT f.*, c.unique_clubs,
        (SELECT b FROM rule_bands AS b WHERE b.min_n <= f.n AND (b.max_n IS NULL OR b.max_n >= f.n)
         ORDER BY b.priority LIMIT 1) AS band
    FROM fin AS f JOIN clubs AS c USING (event, category)),
lab AS (
    SELECT *,
        CASE WHEN band IS NOT NULL AND finalist = 1 AND coalesce(band.max_rank, 1) <> 0
                  AND (band.max_rank IS NULL OR rank <= band.max_rank) AND unique_clubs >= band.min_clubs
             THEN 1 ELSE 0 END AS label
    FROM banded)
SELECT competition_id, row_pos, couple, n, judges, category, event, country, club,
    obtained_final, obtained_points, points_after, finals_after,
    points_after - obtained_points AS points_before, finals_after - obtained_final AS finals_before,
    rank, finalist, CAST(unique_clubs AS BIGINT) AS unique_clubs, CAST(label AS INTEGER) AS label,
    CASE WHEN len(string_split(category, '-')) = 3 THEN string_split(category, '-')[1] END AS age_group,
    CASE WHEN len(string_split(category, '-')) = 3 THEN string_split(category, '-')[2] END AS skill_class,
    CASE WHEN len(string_split(category, '-')) = 3 THEN string_split(category, '-')[3] END AS discipline,
    CASE WHEN regexp_matches(split_part(event, ' - ', 1), '^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$')
         THEN CAST(try_strptime(split_part(event, ' - ', 1), '%d.%m.%Y') AS DATE) END AS event_date,
    CASE WHEN instr(event, ' - ') > 0 THEN substr(event, instr(event, ' - ') + 3) END AS title
FROM lab
