-- The first failing header check of every results table, copies counted once.  Views: raw_tables.
SELECT competition_id,
    CASE WHEN len(header) > 5 AND regexp_matches(coalesce(header[6], ''), '^\s*$') THEN 'without_points'
         WHEN len(header) <> 8 THEN 'column_count'
         WHEN NOT list_contains(header, 'Umístění') THEN 'missing_rank_column'
         WHEN NOT (list_contains(header, 'Číslo páru') AND list_contains(header, 'Nově získaná třída')
                   AND list_contains(header, 'Pozn.')) THEN 'missing_column'
         ELSE 'accepted' END AS reason
FROM (SELECT DISTINCT ON (competition_id) competition_id, header FROM raw_tables WHERE table_pos = 0)
