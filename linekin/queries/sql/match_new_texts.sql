queries AS (
    SELECT DISTINCT embed_text AS query_id, 'dedupe' AS index_variant, 'KEYWORD' AS query_type, 1 AS k, 1 AS depth,
           regexp_extract_all(lower(concat_ws(' ', vendor_name, vendor_style, product_description,
               department_description, class_name, category_name, buyer_name, text_country)),
               '[\p{L}\p{N}]+') AS tokens,
           NULL::DOUBLE[] AS embedding, []::STRUCT(field_no INT, allowed VARCHAR[])[] AS conditions
    FROM latest_changes ANTI JOIN products USING (embed_text)
    WHERE change_type <> 'delete' AND usable AND NOT shifted
)

SELECT query_id AS embed_text, rec_id AS neighbour_rec_id, embed_text AS neighbour_text,
       ps_product_id AS suggested_label, score
FROM ranked_hits
