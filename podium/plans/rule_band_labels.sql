-- The rule-based final credit of every compiled row ({{compiled_results}}).
SELECT competition_id, row_pos, label FROM ({{compiled_results}})
