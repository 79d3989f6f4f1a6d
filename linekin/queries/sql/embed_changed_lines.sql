SELECT rec_id, ps_product_id, embed_text, vector_source,
       [x / sqrt(list_dot_product(embedding, embedding)) FOR x IN embedding] AS unit_vector
FROM synced_line_entries
