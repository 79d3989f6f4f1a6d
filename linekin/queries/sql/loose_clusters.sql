SELECT ps_product_id, count(*) AS product_count, sum(source_row_count)::BIGINT AS line_count,
       count(DISTINCT product_description) AS description_count,
       len(list_reduce(
           list(regexp_extract_all(lower(product_description), '[\p{L}\p{N}]+'))
               FILTER (product_description IS NOT NULL),
           lambda shared, tokens: list_intersect(shared, tokens))) AS shared_tokens
FROM products WHERE ps_product_id IS NOT NULL GROUP BY ps_product_id HAVING description_count > 1
