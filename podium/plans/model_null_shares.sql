-- Share of nulls in every model-table column ({{model_table}}).
WITH m AS ({{model_table}})
SELECT 'label' AS column, CAST(count(*) - count(label) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM m
UNION ALL
SELECT 'n' AS column, CAST(count(*) - count(n) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM m
UNION ALL
SELECT 'country' AS column, CAST(count(*) - count(country) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM m
UNION ALL
SELECT 'club' AS column, CAST(count(*) - count(club) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM m
UNION ALL
SELECT 'points_before' AS column, CAST(count(*) - count(points_before) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM m
UNION ALL
SELECT 'finals_before' AS column, CAST(count(*) - count(finals_before) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM m
UNION ALL
SELECT 'first_in_class' AS column, CAST(count(*) - count(first_in_class) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM m
UNION ALL
SELECT 'avg_points' AS column, CAST(count(*) - count(avg_points) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM m
UNION ALL
SELECT 'avg_finals' AS column, CAST(count(*) - count(avg_finals) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM m
UNION ALL
SELECT 'participations' AS column, CAST(count(*) - count(participations) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM m
UNION ALL
SELECT 'days_in_class' AS column, CAST(count(*) - count(days_in_class) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM m
UNION ALL
SELECT 'days_since_first' AS column, CAST(count(*) - count(days_since_first) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM m
UNION ALL
SELECT 'prev_participations' AS column, CAST(count(*) - count(prev_participations) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM m
UNION ALL
SELECT 'days_in_prev_class' AS column, CAST(count(*) - count(days_in_prev_class) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM m
UNION ALL
SELECT 'avg_rank' AS column, CAST(count(*) - count(avg_rank) AS DOUBLE) / nullif(count(*), 0) AS null_share FROM m
