-- Mean and population deviation of each numeric feature over the model table ({{model_table}}).
WITH m AS ({{model_table}}),
l AS (
    SELECT v.variable, CAST(v.value AS DOUBLE) AS value FROM m,
    (VALUES ('n', m.n), ('points_before', m.points_before), ('finals_before', m.finals_before),
            ('first_in_class', m.first_in_class), ('avg_points', m.avg_points), ('avg_finals', m.avg_finals),
            ('participations', m.participations), ('days_in_class', m.days_in_class),
            ('days_since_first', m.days_since_first), ('prev_participations', m.prev_participations),
            ('days_in_prev_class', m.days_in_prev_class), ('avg_rank', m.avg_rank)) AS v(variable, value))
SELECT variable, avg(value) AS mean, stddev_pop(value) AS deviation FROM l WHERE value IS NOT NULL GROUP BY variable
