field_names AS (
    SELECT field_name FROM (SELECT count(COLUMNS(*)) FROM po_lines) UNPIVOT (n FOR field_name IN (COLUMNS(*)))
)

SELECT f.field_name, count(c.field_name) AS line_count, line_count - count(field_value) AS null_count,
       count(*) FILTER (field_value = '') AS empty_count, count(*) FILTER (is_placeholder) AS placeholder_count,
       (null_count + empty_count + placeholder_count) / greatest(line_count, 1) AS missing_share,
       count(DISTINCT field_value) FILTER (field_value <> '' AND NOT is_placeholder) AS distinct_values
FROM field_names f LEFT JOIN sound_cells c ON c.field_name = f.field_name GROUP BY f.field_name
