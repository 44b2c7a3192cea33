-- Rows of header-accepted results tables whose rank cell is a place or a shared place.  Views: raw_tables.
WITH t AS (SELECT DISTINCT ON (competition_id) competition_id, header, rows FROM raw_tables WHERE table_pos = 0),
ok AS (SELECT t.* FROM t JOIN ({{header_reasons}}) AS h USING (competition_id) WHERE h.reason = 'accepted'),
cells AS (SELECT competition_id, header, unnest(rows) AS cells, generate_subscripts(rows, 1) AS row_pos FROM ok)
SELECT competition_id, CAST(row_pos AS INTEGER) AS row_pos, cells[list_position(header, 'Umístění')] AS rank_raw
FROM cells
WHERE coalesce(contains(cells[list_position(header, 'Umístění')], '-')
               OR regexp_matches(cells[list_position(header, 'Umístění')], '^\p{N}+$'), false)
