SELECT field_name, field_value, count(*) AS line_count, min(rec_id) AS example_rec_id
FROM filter_cells GROUP BY field_name, field_value
QUALIFY field_name = 'export_country' AND NOT regexp_full_match(field_value, '[A-Z]{3}')
     OR field_name = 'source_region'
        AND row_number() OVER (PARTITION BY field_name ORDER BY count(*) DESC, field_value) > 5
