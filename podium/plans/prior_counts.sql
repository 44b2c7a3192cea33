-- Earlier results in the history ({{history_features}}).
SELECT competition_id, row_pos, participations FROM ({{history_features}})
