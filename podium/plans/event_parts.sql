-- Date text and title of every distinct event text.  Views: raw_tables.
SELECT event, split_part(event, ' - ', 1) AS date_text,
       CASE WHEN instr(event, ' - ') > 0 THEN substr(event, instr(event, ' - ') + 3) END AS title
FROM (SELECT DISTINCT event FROM raw_tables)
