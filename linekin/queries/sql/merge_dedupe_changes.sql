SELECT embed_text, min(rec_id) AS rec_id, min(label) AS ps_product_id, count(*) AS source_row_count,
       list_sort(list(DISTINCT rec_id))[1:20] AS source_rec_ids, count(DISTINCT label) > 1 AS label_ambiguous
FROM (SELECT *, if(trim(ps_product_id, ' ') <> '', ps_product_id, NULL) AS label FROM synced_rows)
GROUP BY embed_text
