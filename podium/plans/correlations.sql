-- Pearson correlations of every ordered pair of the label and numeric columns, over pair-complete rows
-- ({{model_table}}).  Null where a column is constant or fewer than two rows remain.
WITH m AS (SELECT row_number() OVER () AS id, * FROM ({{model_table}})),
l AS (SELECT id, v.name, CAST(v.val AS DOUBLE) AS val FROM m, (VALUES ('label', m.label), ('n', m.n), ('points_before', m.points_before), ('finals_before', m.finals_before), ('first_in_class', m.first_in_class), ('avg_points', m.avg_points), ('avg_finals', m.avg_finals), ('participations', m.participations), ('days_in_class', m.days_in_class), ('days_since_first', m.days_since_first), ('prev_participations', m.prev_participations), ('days_in_prev_class', m.days_in_prev_class), ('avg_rank', m.avg_rank)) AS v(name, val)),
s AS (
    SELECT a.name AS x, b.name AS y,
        CASE WHEN count(*) >= 2 AND stddev_samp(a.val) > 0 AND stddev_samp(b.val) > 0
             THEN covar_samp(a.val, b.val) / (stddev_samp(a.val) * stddev_samp(b.val)) END AS corr
    FROM l AS a JOIN l AS b USING (id)
    WHERE a.val IS NOT NULL AND b.val IS NOT NULL
    GROUP BY a.name, b.name),
names AS (SELECT DISTINCT name FROM l)
SELECT x.name AS x, y.name AS y, CASE WHEN x.name = y.name AND s.corr IS NOT NULL THEN 1.0 ELSE s.corr END AS corr
FROM names AS x CROSS JOIN names AS y LEFT JOIN s ON s.x = x.name AND s.y = y.name
