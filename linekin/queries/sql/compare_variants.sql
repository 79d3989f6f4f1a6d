runs AS (
    SELECT * FROM (VALUES ('full'), ('dedupe')) variants(index_variant), (VALUES ('ANN'), ('HYBRID')) kinds(query_type)
)

queries AS (
    SELECT concat(index_variant, query_type, sample_no) AS query_id, *
    FROM sample_queries JOIN runs USING (index_variant)
    WHERE population = 'multi_vsn_clusters' AND sample_no <= 150
)

SELECT * FROM run_metrics
