queries AS (
    SELECT * REPLACE ('full' AS index_variant, 'ANN' AS query_type) FROM requests WHERE NOT rejected
)

SELECT query_id AS request_id, hit_rank, rec_id, embed_text, score FROM ranked_hits
