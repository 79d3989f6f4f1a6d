runs AS (
    SELECT *, 'KEYWORD' AS query_type
    FROM (VALUES ('all', true, true), ('no_buyer', false, true), ('no_country', true, false),
                 ('no_buyer_country', false, false)) field_sets(index_variant, with_buyer, with_country)
)

shortened AS (
    SELECT index_variant, rec_id, label, vendor_name, vendor_style, product_description, department_description,
           class_name, category_name, if(with_buyer, buyer_name, NULL) AS buyer_name,
           if(with_country, text_country, NULL) AS text_country
    FROM usable_lines JOIN runs ON true
)

variant_rows AS (
    SELECT index_variant,
           concat_ws(' | ',
               'vendor_name: ' || vendor_name, 'vendor_style: ' || vendor_style,
               'product_description: ' || product_description,
               'department_description: ' || department_description, 'class_name: ' || class_name,
               'category_name: ' || category_name, 'buyer_name: ' || buyer_name,
               'export_country: ' || text_country) AS embed_text,
           min(label) AS ps_product_id, min(COLUMNS(* EXCLUDE (index_variant, label)))
    FROM shortened GROUP BY 1, 2 HAVING embed_text <> ''
    UNION ALL BY NAME SELECT * FROM search_rows WHERE false
)

queries AS (
    SELECT concat(index_variant, sample_no) AS query_id, * FROM sample_queries JOIN runs USING (index_variant)
    WHERE population = 'multi_vsn_clusters'
)

SELECT index_variant AS field_set,
       (SELECT count(*) FROM variant_rows WHERE index_variant = run_metrics.index_variant) AS product_count,
       sampled, precision_at_k, recall_at_k
FROM run_metrics
