SELECT index_variant, rec_id, ps_product_id, embed_text,
       [x / sqrt(list_dot_product(embedding, embedding)) FOR x IN embedding] AS unit_vector
FROM entries
