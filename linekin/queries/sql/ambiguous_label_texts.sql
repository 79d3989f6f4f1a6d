SELECT embed_text, ps_product_id, count(*) AS line_count, min(rec_id) AS first_rec_id,
       ps_product_id = min(ps_product_id) OVER (PARTITION BY embed_text) AS is_kept
FROM labelled_rows GROUP BY embed_text, ps_product_id QUALIFY count(*) OVER (PARTITION BY embed_text) > 1
