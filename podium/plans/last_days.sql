-- The first result of each history's last competition day ({{history_features}}).
SELECT couple, skill_class, discipline,
    arg_max(event_date, [epoch(event_date)::BIGINT, -competition_id, -row_pos]) AS event_date,
    arg_max(participations, [epoch(event_date)::BIGINT, -competition_id, -row_pos]) AS participations,
    arg_max(days_in_class, [epoch(event_date)::BIGINT, -competition_id, -row_pos]) AS days_in_class
FROM ({{history_features}}) GROUP BY couple, skill_class, discipline
