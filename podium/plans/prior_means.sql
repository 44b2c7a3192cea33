-- Prior means of points and finals, the filled-in zero counted ({{history_features}}).
SELECT competition_id, row_pos, avg_points, avg_finals FROM ({{history_features}})
