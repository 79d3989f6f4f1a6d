terms AS (
    SELECT lookup_id, coalesce(max_rows, 5) AS wanted,
           nullif(lower(trim(vendor_style, ' ')), '') AS style_term,
           nullif(lower(trim(vendor_name, ' ')), '') AS vendor_term
    FROM lookup_requests WHERE wanted BETWEEN 1 AND 100 AND coalesce(style_term, vendor_term) IS NOT NULL
)

matching AS (
    SELECT *, count(*) OVER (PARTITION BY lookup_id, ps_product_id) AS cluster_distinct_texts
    FROM terms JOIN products ON (style_term IS NULL OR contains(lower(vendor_style), style_term))
                            AND (vendor_term IS NULL OR contains(lower(vendor_name), vendor_term))
    WHERE ps_product_id IS NOT NULL
)

SELECT lookup_id,
       (row_number() OVER (PARTITION BY lookup_id ORDER BY cluster_distinct_texts DESC, source_row_count DESC,
                           vendor_style NULLS FIRST, embed_text))::INT AS hit_rank,
       rec_id, ps_product_id, vendor_name, vendor_style, embed_text, source_row_count, cluster_distinct_texts
FROM matching QUALIFY hit_rank <= wanted
