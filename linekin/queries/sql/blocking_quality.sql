keyed AS (
    SELECT 'department' AS scheme, department_num AS a, '' AS b, ps_product_id FROM labelled_rows
    UNION ALL SELECT 'department_class', department_num, class_num, ps_product_id FROM labelled_rows
    UNION ALL SELECT 'vendor', vendor_name, '', ps_product_id FROM labelled_rows
    UNION ALL SELECT 'style_key', vendor_name, vendor_style, ps_product_id FROM labelled_rows
)

partners AS (
    SELECT scheme, count(*) OVER (PARTITION BY scheme, a, b) - 1 AS all_partners,
           count(*) OVER (PARTITION BY scheme, a, b, ps_product_id) - 1 AS true_partners
    FROM keyed WHERE a IS NOT NULL AND b IS NOT NULL
)

SELECT scheme, all_pairs, true_pairs,
       coalesce(sum(all_partners) // 2, 0)::BIGINT AS candidate_pairs,
       coalesce(sum(true_partners) // 2, 0)::BIGINT AS true_candidates,
       true_candidates / greatest(true_pairs, 1) AS pair_completeness,
       (all_pairs - candidate_pairs) / greatest(all_pairs, 1) AS reduction_ratio
FROM (SELECT unnest(['department', 'department_class', 'vendor', 'style_key']) AS scheme,
             coalesce(sum(lines) * (sum(lines) - 1) // 2, 0)::BIGINT AS all_pairs,
             coalesce(sum(lines * (lines - 1) // 2), 0)::BIGINT AS true_pairs
      FROM cluster_sizes)
LEFT JOIN partners USING (scheme) GROUP BY scheme, all_pairs, true_pairs
