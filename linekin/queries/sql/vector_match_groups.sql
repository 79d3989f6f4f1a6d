links AS MATERIALIZED (
    SELECT embed_text, neighbour_text FROM block_cosines WHERE score >= 0.85
)

SELECT embed_text, rec_id, min(rec_id) OVER linked AS group_id, count(*) OVER linked AS group_products
FROM linked_products WINDOW linked AS (PARTITION BY component)
