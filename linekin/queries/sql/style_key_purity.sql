pairings AS (
    SELECT ps_product_id, concat_ws('|', vendor_name, vendor_style) AS vsn, count(*) AS n
    FROM labelled_rows GROUP BY ALL
)

SELECT *
FROM (SELECT count(*) AS multi_line_clusters, count(*) FILTER (vsns = 1) AS one_vsn_clusters,
             count(*) FILTER (vsns > 1) AS multi_vsn_clusters,
             one_vsn_clusters / greatest(multi_line_clusters, 1) AS one_vsn_share
      FROM (SELECT count(*) AS vsns FROM pairings GROUP BY ps_product_id HAVING sum(n) > 1)),
     (SELECT count(*) AS vsn_count, count(*) FILTER (clusters > 1) AS spanning_vsns,
             coalesce(max(clusters), 0) AS max_clusters_per_vsn
      FROM (SELECT count(*) AS clusters FROM pairings GROUP BY vsn))
