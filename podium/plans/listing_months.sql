-- Listing months of the scraped tables with their distinct tables, when nothing is stored.  Views: raw_tables.
SELECT year, month, CAST(count(DISTINCT (competition_id, table_pos)) AS BIGINT) AS tables
FROM raw_tables GROUP BY year, month
