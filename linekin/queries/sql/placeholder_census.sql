SELECT field_name, field_value AS spelling, count(*) AS line_count
FROM sound_cells WHERE is_placeholder GROUP BY ALL
