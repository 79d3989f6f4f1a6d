SELECT embed_text, rec_id, ps_product_id, previous_rec_id, vector_source,
       [x / sqrt(list_dot_product(embedding, embedding)) FOR x IN embedding] AS unit_vector
FROM synced_product_entries
