-- Points, credited final and rank of the previous result in the history ({{history_features}}).
SELECT competition_id, row_pos, prev_points, prev_final, prev_rank FROM ({{history_features}})
