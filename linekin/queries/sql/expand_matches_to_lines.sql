queries AS (
    SELECT * REPLACE ('dedupe' AS index_variant, 'ANN' AS query_type, conditions[1:0] AS conditions) FROM requests
)

SELECT query_id AS request_id, hit.rec_id AS product_rec_id, line.rec_id,
       po_mstr_num, po_create_date, total_ordered_units
FROM ranked_hits hit JOIN usable_lines line USING (embed_text) WHERE hit_rank = 1
