-- Days since the first result of the history ({{history_features}}).
SELECT competition_id, row_pos, days_in_class FROM ({{history_features}})
