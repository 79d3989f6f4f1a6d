queries AS (
    SELECT * FROM requests WHERE NOT rejected
)

SELECT query_id AS request_id, hit_rank, rec_id, embed_text, score,
       if(query_cluster_id IS NULL, NULL, ps_product_id IS NOT DISTINCT FROM query_cluster_id) AS cluster_match
FROM ranked_hits JOIN queries USING (query_id)
