SELECT index_variant, k, count(*) AS sampled, avg(matched / slots) AS precision_at_k,
       avg(matched / k) AS naive_precision, avg(distinct_matched / slots) AS distinct_precision,
       avg((matched > 0)::INT) AS recall_at_k
FROM response_scores WHERE siblings > 0 GROUP BY index_variant, k
