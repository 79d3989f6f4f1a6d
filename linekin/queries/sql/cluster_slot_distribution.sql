SELECT k::INT AS k, count(texts) AS clusters, count(*) FILTER (texts > 1) AS eligible_clusters,
       count(*) FILTER (texts > k) AS filling_clusters, filling_clusters / greatest(clusters, 1) AS filling_share,
       coalesce(avg(least(k, texts - 1) / k) FILTER (texts > 1), 0) AS naive_ceiling
FROM range(1, 11) sizes(k) LEFT JOIN cluster_sizes ON true GROUP BY k
