SELECT f.field_name, count(*) FILTER (contains(field_value, 'DNU')) AS marked_lines,
       count(DISTINCT field_value) FILTER (contains(field_value, 'DNU')) AS marked_names,
       marked_lines / count(*) AS marked_share
FROM (VALUES ('class_name'), ('category_name')) f(field_name) LEFT JOIN sound_cells USING (field_name)
GROUP BY f.field_name
