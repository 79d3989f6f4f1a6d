runs AS (
    SELECT 'full' AS index_variant, 'ANN' AS query_type
)

queries AS (
    SELECT sample_no AS query_id, * FROM sample_queries JOIN runs USING (index_variant)
    WHERE population = 'multi_text_clusters'
)

SELECT * EXCLUDE (index_variant, query_type) FROM run_metrics
