-- Prior mean of ranks, the filled-in zero counted ({{history_features}}).
SELECT competition_id, row_pos, avg_rank FROM ({{history_features}})
