-- Validated result rows: last publication per listing month, event and raw
-- category; header checks; curated category; ranked rows with field size and
-- judges.  Views: raw_tables, category_map.
WITH t AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY competition_id, table_pos) AS rn FROM raw_tables)
    WHERE rn = 1),
comps AS (SELECT DISTINCT competition_id, year, month, event, category_raw, link_pos FROM t),
latest AS (
    SELECT competition_id FROM (
        SELECT *, max(link_pos) OVER (PARTITION BY year, month, event, category_raw) AS top FROM comps)
    WHERE link_pos = top),
cm AS (SELECT DISTINCT category_raw, category FROM category_map),
res AS (
    SELECT r.*, cm.category,
        CASE WHEN len(header) > 5 AND regexp_matches(coalesce(header[6], ''), '^\s*$') THEN 'without_points'
             WHEN len(header) <> 8 THEN 'column_count'
             WHEN NOT list_contains(header, 'Umístění') THEN 'missing_rank_column'
             WHEN NOT (list_contains(header, 'Číslo páru') AND list_contains(header, 'Nově získaná třída')
                       AND list_contains(header, 'Pozn.')) THEN 'missing_column'
             WHEN cm.category IS NULL THEN 'unknown_category'
             ELSE 'accepted' END AS reason
    FROM t AS r LEFT JOIN cm USING (category_raw)
    WHERE r.table_pos = 0 AND r.competition_id IN (SELECT competition_id FROM latest)),
judges AS (SELECT competition_id, rows[1][2] AS judges FROM t WHERE table_pos = 1),
cells AS (
    SELECT competition_id, year, month, category, event, header,
           unnest(rows) AS cells, generate_subscripts(rows, 1) AS row_pos
    FROM res WHERE reason = 'accepted'),
picked AS (
    SELECT competition_id, row_pos, year, month, category, event,
           cells[list_position(header, 'Umístění')] AS rank_raw,
           cells[list_position(header, 'Taneční pár')] AS couple,
           cells[list_position(header, 'Klub(stát)')] AS club_raw,
           cells[list_position(header, 'Body a finále získané v soutěži')] AS gained_raw,
           cells[list_position(header, 'Body a finále po soutěži')] AS total_raw
    FROM cells),
kept AS (
    SELECT * FROM picked
    WHERE coalesce(contains(rank_raw, '-') OR regexp_matches(rank_raw, '^\p{N}+$'), false))
SELECT k.competition_id, CAST(k.row_pos AS INTEGER) AS row_pos, k.year, k.month, k.rank_raw, k.couple,
       k.club_raw, k.gained_raw, k.total_raw,
       CAST(count(*) OVER (PARTITION BY k.competition_id) AS BIGINT) AS n,
       j.judges, k.category, k.event
FROM kept AS k LEFT JOIN judges AS j USING (competition_id)
