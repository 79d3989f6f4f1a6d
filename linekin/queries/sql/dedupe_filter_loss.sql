per_text AS (
    SELECT field_name, count(*) - 1 AS other_values, sum(n) - max(n) AS other_lines
    FROM (SELECT field_name, embed_text, field_value, count(*) AS n FROM filter_cells GROUP BY ALL)
    GROUP BY field_name, embed_text
)

SELECT field_name, count(other_values) AS texts_with_value, count(*) FILTER (other_values > 0) AS varying_texts,
       coalesce(sum(other_values), 0)::BIGINT AS hidden_values,
       coalesce(sum(other_lines), 0)::BIGINT AS min_hidden_lines
FROM (VALUES ('source_region'), ('export_country'), ('import_domestic'), ('banner'), ('department_num'),
             ('class_num')) fields(field_name)
LEFT JOIN per_text USING (field_name) GROUP BY field_name
