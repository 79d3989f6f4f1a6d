SELECT coalesce(sum(source_row_count), 0)::BIGINT AS source_rows, count(*) AS dedupe_rows,
       count(DISTINCT rec_id) AS distinct_ids, count(ps_product_id) AS labelled,
       count(*) FILTER (label_ambiguous) AS label_ambiguous,
       floor(100 * source_rows / greatest(dedupe_rows, 1) + 0.5) / 100 AS collapse_ratio,
       distinct_ids = dedupe_rows AS ids_unique
FROM products
