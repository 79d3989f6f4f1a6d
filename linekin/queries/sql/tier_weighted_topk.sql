tiers AS (
    SELECT embed_text, rec_id, [regexp_extract_all(lower(tier), '[\p{L}\p{N}]+') FOR tier IN [
               concat_ws(' ', vendor_name, vendor_style), concat_ws(' ', product_description),
               concat_ws(' ', department_description, class_name, category_name, buyer_name, text_country)
           ]] AS tokens
    FROM products
)

scored AS (
    SELECT pair.*, b.rec_id AS neighbour_rec_id,
           round(list_sum([
               [0.6, 0.3, 0.1][tier]::DOUBLE * len(list_intersect(a.tokens[tier], b.tokens[tier]))
               / greatest(list_unique(a.tokens[tier] || b.tokens[tier]), 1) FOR tier IN [1, 2, 3]
           ]), 9) AS score
    FROM block_neighbours pair
    JOIN tiers a ON a.embed_text = pair.embed_text JOIN tiers b ON b.embed_text = pair.neighbour_text
)

SELECT embed_text,
       (row_number() OVER (PARTITION BY embed_text ORDER BY score DESC, neighbour_rec_id, neighbour_text))::INT
           AS hit_rank,
       neighbour_rec_id, neighbour_text, score
FROM scored WHERE score >= 0.5 QUALIFY hit_rank <= 3
