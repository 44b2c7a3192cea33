-- Calendar date of every distinct event text, from its day.month.year part.  Views: raw_tables.
SELECT event,
    CASE WHEN regexp_matches(split_part(event, ' - ', 1), '^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}$')
         THEN CAST(try_strptime(split_part(event, ' - ', 1), '%d.%m.%Y') AS DATE) END AS event_date
FROM (SELECT DISTINCT event FROM raw_tables)
