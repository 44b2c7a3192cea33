-- Days since the couple's first result in the discipline, any class ({{history_features}}).
SELECT competition_id, row_pos, days_since_first FROM ({{history_features}})
