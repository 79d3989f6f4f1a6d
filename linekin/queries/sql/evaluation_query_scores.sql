queries AS (
    SELECT sample_no AS query_id, 'ANN' AS query_type, * FROM sample_queries
    WHERE index_variant = 'full' AND population = 'multi_text_clusters'
)

kept AS (
    SELECT query_id, arg_min(h.ps_product_id IS NOT DISTINCT FROM q.ps_product_id, hit_rank) AS is_match
    FROM queries q JOIN ranked_hits h USING (query_id) WHERE h.embed_text <> q.embed_text
    GROUP BY query_id, h.embed_text
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY min(hit_rank)) <= 3
)

SELECT sample_no, rec_id, embed_text, count(is_match)::INT AS returned, (count(*) FILTER (is_match))::INT AS matched,
       cluster_texts - 1 AS siblings, least(3, siblings)::INT AS slots_available,
       matched / slots_available AS precision_at_k, matched > 0 AS hit,
       EXISTS (FROM ranked_hits h WHERE h.query_id = sample_no AND h.rec_id = queries.rec_id) AS self_returned
FROM queries LEFT JOIN kept USING (query_id) GROUP BY sample_no, rec_id, embed_text, cluster_texts
