-- Count, mean, sample deviation, extremes and interpolated quartiles of each numeric model column ({{model_table}}).
WITH m AS ({{model_table}})
SELECT 'label' AS column, CAST(count(label) AS BIGINT) AS count, avg(label) AS mean, stddev_samp(label) AS std, CAST(min(label) AS DOUBLE) AS min, quantile_cont(label, 0.25) AS q25, quantile_cont(label, 0.5) AS q50, quantile_cont(label, 0.75) AS q75, CAST(max(label) AS DOUBLE) AS max FROM m
UNION ALL
SELECT 'n' AS column, CAST(count(n) AS BIGINT) AS count, avg(n) AS mean, stddev_samp(n) AS std, CAST(min(n) AS DOUBLE) AS min, quantile_cont(n, 0.25) AS q25, quantile_cont(n, 0.5) AS q50, quantile_cont(n, 0.75) AS q75, CAST(max(n) AS DOUBLE) AS max FROM m
UNION ALL
SELECT 'points_before' AS column, CAST(count(points_before) AS BIGINT) AS count, avg(points_before) AS mean, stddev_samp(points_before) AS std, CAST(min(points_before) AS DOUBLE) AS min, quantile_cont(points_before, 0.25) AS q25, quantile_cont(points_before, 0.5) AS q50, quantile_cont(points_before, 0.75) AS q75, CAST(max(points_before) AS DOUBLE) AS max FROM m
UNION ALL
SELECT 'finals_before' AS column, CAST(count(finals_before) AS BIGINT) AS count, avg(finals_before) AS mean, stddev_samp(finals_before) AS std, CAST(min(finals_before) AS DOUBLE) AS min, quantile_cont(finals_before, 0.25) AS q25, quantile_cont(finals_before, 0.5) AS q50, quantile_cont(finals_before, 0.75) AS q75, CAST(max(finals_before) AS DOUBLE) AS max FROM m
UNION ALL
SELECT 'first_in_class' AS column, CAST(count(first_in_class) AS BIGINT) AS count, avg(first_in_class) AS mean, stddev_samp(first_in_class) AS std, CAST(min(first_in_class) AS DOUBLE) AS min, quantile_cont(first_in_class, 0.25) AS q25, quantile_cont(first_in_class, 0.5) AS q50, quantile_cont(first_in_class, 0.75) AS q75, CAST(max(first_in_class) AS DOUBLE) AS max FROM m
UNION ALL
SELECT 'avg_points' AS column, CAST(count(avg_points) AS BIGINT) AS count, avg(avg_points) AS mean, stddev_samp(avg_points) AS std, CAST(min(avg_points) AS DOUBLE) AS min, quantile_cont(avg_points, 0.25) AS q25, quantile_cont(avg_points, 0.5) AS q50, quantile_cont(avg_points, 0.75) AS q75, CAST(max(avg_points) AS DOUBLE) AS max FROM m
UNION ALL
SELECT 'avg_finals' AS column, CAST(count(avg_finals) AS BIGINT) AS count, avg(avg_finals) AS mean, stddev_samp(avg_finals) AS std, CAST(min(avg_finals) AS DOUBLE) AS min, quantile_cont(avg_finals, 0.25) AS q25, quantile_cont(avg_finals, 0.5) AS q50, quantile_cont(avg_finals, 0.75) AS q75, CAST(max(avg_finals) AS DOUBLE) AS max FROM m
UNION ALL
SELECT 'participations' AS column, CAST(count(participations) AS BIGINT) AS count, avg(participations) AS mean, stddev_samp(participations) AS std, CAST(min(participations) AS DOUBLE) AS min, quantile_cont(participations, 0.25) AS q25, quantile_cont(participations, 0.5) AS q50, quantile_cont(participations, 0.75) AS q75, CAST(max(participations) AS DOUBLE) AS max FROM m
UNION ALL
SELECT 'days_in_class' AS column, CAST(count(days_in_class) AS BIGINT) AS count, avg(days_in_class) AS mean, stddev_samp(days_in_class) AS std, CAST(min(days_in_class) AS DOUBLE) AS min, quantile_cont(days_in_class, 0.25) AS q25, quantile_cont(days_in_class, 0.5) AS q50, quantile_cont(days_in_class, 0.75) AS q75, CAST(max(days_in_class) AS DOUBLE) AS max FROM m
UNION ALL
SELECT 'days_since_first' AS column, CAST(count(days_since_first) AS BIGINT) AS count, avg(days_since_first) AS mean, stddev_samp(days_since_first) AS std, CAST(min(days_since_first) AS DOUBLE) AS min, quantile_cont(days_since_first, 0.25) AS q25, quantile_cont(days_since_first, 0.5) AS q50, quantile_cont(days_since_first, 0.75) AS q75, CAST(max(days_since_first) AS DOUBLE) AS max FROM m
UNION ALL
SELECT 'prev_participations' AS column, CAST(count(prev_participations) AS BIGINT) AS count, avg(prev_participations) AS mean, stddev_samp(prev_participations) AS std, CAST(min(prev_participations) AS DOUBLE) AS min, quantile_cont(prev_participations, 0.25) AS q25, quantile_cont(prev_participations, 0.5) AS q50, quantile_cont(prev_participations, 0.75) AS q75, CAST(max(prev_participations) AS DOUBLE) AS max FROM m
UNION ALL
SELECT 'days_in_prev_class' AS column, CAST(count(days_in_prev_class) AS BIGINT) AS count, avg(days_in_prev_class) AS mean, stddev_samp(days_in_prev_class) AS std, CAST(min(days_in_prev_class) AS DOUBLE) AS min, quantile_cont(days_in_prev_class, 0.25) AS q25, quantile_cont(days_in_prev_class, 0.5) AS q50, quantile_cont(days_in_prev_class, 0.75) AS q75, CAST(max(days_in_prev_class) AS DOUBLE) AS max FROM m
UNION ALL
SELECT 'avg_rank' AS column, CAST(count(avg_rank) AS BIGINT) AS count, avg(avg_rank) AS mean, stddev_samp(avg_rank) AS std, CAST(min(avg_rank) AS DOUBLE) AS min, quantile_cont(avg_rank, 0.25) AS q25, quantile_cont(avg_rank, 0.5) AS q50, quantile_cont(avg_rank, 0.75) AS q75, CAST(max(avg_rank) AS DOUBLE) AS max FROM m
