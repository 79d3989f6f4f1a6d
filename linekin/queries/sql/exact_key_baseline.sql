key_scores AS (
    SELECT multi_vsn, least(3, cluster_texts - 1) AS slots,
           coalesce(list_sum(list((h.ps_product_id IS NOT DISTINCT FROM q.ps_product_id)::INT
                                  ORDER BY h.rec_id, h.embed_text)[1:3]), 0) AS matched
    FROM products q JOIN eligible e ON e.ps_product_id = q.ps_product_id AND e.index_variant = 'dedupe'
    LEFT JOIN products h
      ON h.vendor_name = q.vendor_name AND h.vendor_style = q.vendor_style AND h.embed_text <> q.embed_text
    GROUP BY q.embed_text, multi_vsn, cluster_texts
)

SELECT population, count(slots) AS query_count, count(*) FILTER (matched > 0) AS hits,
       coalesce(avg(matched / slots), 0) AS precision_at_k, hits / greatest(query_count, 1) AS recall_at_k
FROM (VALUES ('multi_text_clusters'), ('multi_vsn_clusters')) populations(population)
LEFT JOIN key_scores ON multi_vsn OR population = 'multi_text_clusters' GROUP BY population
