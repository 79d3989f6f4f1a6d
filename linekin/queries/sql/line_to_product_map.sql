SELECT r.rec_id, p.rec_id AS product_rec_id, p.ps_product_id AS product_label, source_row_count,
       list_contains(source_rec_ids, r.rec_id) AS in_capped_list
FROM search_rows r JOIN products p USING (embed_text)
