SELECT *, candidate_pairs / greatest(sum(candidate_pairs) OVER (), 1) AS pair_share
FROM (SELECT department_num, class_num, count(*) AS line_count, count(DISTINCT embed_text) AS product_count,
             product_count * (product_count - 1) // 2 AS candidate_pairs
      FROM search_rows WHERE department_num IS NOT NULL AND class_num IS NOT NULL
      GROUP BY department_num, class_num)
