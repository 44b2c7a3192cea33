-- Participations and days of the class directly below, from its last day ({{last_days}}).
WITH f AS ({{history_features}}), l AS ({{last_days}})
SELECT f.competition_id, f.row_pos,
    CAST(coalesce(l.participations, 0) AS BIGINT) AS prev_participations,
    CAST(coalesce(l.days_in_class, 0) AS BIGINT) AS days_in_prev_class
FROM f LEFT JOIN l
  ON l.couple = f.couple AND l.discipline = f.discipline
 AND l.skill_class = CASE f.skill_class WHEN 'D' THEN 'E' WHEN 'C' THEN 'D' WHEN 'B' THEN 'C' WHEN 'A' THEN 'B' END
