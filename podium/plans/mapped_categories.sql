-- Unified category of each competition by exact raw-name match.  Views: raw_tables, category_map.
WITH c AS (SELECT DISTINCT competition_id, category_raw FROM raw_tables),
m AS (SELECT DISTINCT category_raw, category FROM category_map)
SELECT c.competition_id, c.category_raw, m.category,
       CASE WHEN m.category IS NULL THEN 'unknown_category' ELSE 'ok' END AS status
FROM c LEFT JOIN m USING (category_raw)
