-- Judges (info table, row 0, column 1) of every competition with a results table.  Views: raw_tables.
WITH r AS (SELECT DISTINCT ON (competition_id) competition_id, event FROM raw_tables WHERE table_pos = 0),
i AS (SELECT DISTINCT ON (competition_id) competition_id, rows[1][2] AS judges FROM raw_tables WHERE table_pos = 1)
SELECT r.competition_id, r.event, i.judges FROM r LEFT JOIN i USING (competition_id)
