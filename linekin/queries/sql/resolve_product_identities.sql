SELECT embed_text, rec_id, min(rec_id) OVER entity AS entity_id, count(*) OVER entity AS entity_products,
       (sum(source_row_count) OVER entity)::BIGINT AS entity_lines
FROM linked_products WINDOW entity AS (PARTITION BY component)
