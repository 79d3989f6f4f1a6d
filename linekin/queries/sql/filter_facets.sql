SELECT field_name, (row_number() OVER (PARTITION BY field_name ORDER BY field_value))::INT AS value_rank, field_value
FROM (SELECT DISTINCT field_name, field_value FROM filter_cells) QUALIFY value_rank <= 200
