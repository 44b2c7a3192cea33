-- Flag of the first result of each history ({{history_features}}).
SELECT competition_id, row_pos, first_in_class FROM ({{history_features}})
