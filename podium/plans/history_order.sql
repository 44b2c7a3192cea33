-- Position of every result in its history ({{history_features}}).
SELECT competition_id, row_pos, couple, skill_class, discipline, event_date, seq FROM ({{history_features}})
