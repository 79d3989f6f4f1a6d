query_scores AS (
    SELECT * FROM response_scores WHERE k = 3 AND siblings > 0
)

runs AS (
    SELECT DISTINCT index_variant, query_type FROM query_scores
)

SELECT * FROM run_metrics
