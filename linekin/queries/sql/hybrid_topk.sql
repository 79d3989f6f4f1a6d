queries AS (
    SELECT * REPLACE ('dedupe' AS index_variant, 'HYBRID' AS query_type, conditions[1:0] AS conditions) FROM requests
)

SELECT query_id AS request_id, hit_rank, rec_id, embed_text, score FROM ranked_hits
