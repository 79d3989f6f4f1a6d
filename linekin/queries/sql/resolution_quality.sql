members AS (
    SELECT component, ps_product_id,
           count(*) OVER (PARTITION BY component) AS in_entity,
           count(*) OVER (PARTITION BY ps_product_id) AS in_cluster,
           count(*) OVER (PARTITION BY component, ps_product_id) AS in_both
    FROM linked_products WHERE ps_product_id IS NOT NULL
)

SELECT count(*) AS labelled_products,
       coalesce(sum(in_entity - 1) // 2, 0)::BIGINT AS predicted_pairs,
       coalesce(sum(in_cluster - 1) // 2, 0)::BIGINT AS true_pairs,
       coalesce(sum(in_both - 1) // 2, 0)::BIGINT AS correct_pairs,
       correct_pairs / greatest(predicted_pairs, 1) AS pair_precision,
       correct_pairs / greatest(true_pairs, 1) AS pair_recall,
       count(DISTINCT ps_product_id) FILTER (in_both < in_cluster) AS split_clusters,
       count(DISTINCT component) FILTER (in_both < in_entity) AS mixed_entities
FROM members
