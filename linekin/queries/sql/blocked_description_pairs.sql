descriptions AS (
    SELECT *, list_distinct(regexp_extract_all(lower(product_description), '[\p{L}\p{N}]+')) AS tokens
    FROM (SELECT DISTINCT department_num, class_num, product_description FROM search_rows)
)

SELECT department_num, class_num, a.product_description AS description_a, b.product_description AS description_b,
       len(list_intersect(a.tokens, b.tokens)) / greatest(list_unique(a.tokens || b.tokens), 1) AS similarity
FROM descriptions a JOIN descriptions b USING (department_num, class_num)
WHERE description_a < description_b AND similarity >= 0.7
