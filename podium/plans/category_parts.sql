-- Age group, class and discipline of each unified category of the validated rows ({{validated_rows}}).
SELECT category,
    CASE WHEN len(string_split(category, '-')) = 3 THEN string_split(category, '-')[1] END AS age_group,
    CASE WHEN len(string_split(category, '-')) = 3 THEN string_split(category, '-')[2] END AS skill_class,
    CASE WHEN len(string_split(category, '-')) = 3 THEN string_split(category, '-')[3] END AS discipline
FROM (SELECT DISTINCT category FROM ({{validated_rows}}))
