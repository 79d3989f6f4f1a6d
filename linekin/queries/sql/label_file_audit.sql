ids AS (
    SELECT rec_id, count(*) AS n, count(DISTINCT ps_product_id) FILTER (trim(ps_product_id, ' ') <> '') AS labels
    FROM cluster_labels WHERE trim(rec_id, ' ') <> '' GROUP BY rec_id
)

SELECT count(*) AS file_rows,
       count(*) FILTER (coalesce(trim(rec_id, ' '), '') = '') AS blank_id_rows,
       count(*) FILTER (coalesce(trim(ps_product_id, ' '), '') = '') AS blank_label_rows,
       (SELECT count(*) FROM ids) AS distinct_ids,
       (SELECT count(*) FROM ids WHERE n > 1) AS repeated_ids,
       (SELECT count(*) FROM ids WHERE labels > 1) AS conflicting_ids,
       (SELECT count(*) FROM ids ANTI JOIN po_lines USING (rec_id)) AS unknown_ids,
       (SELECT count(DISTINCT label) FROM first_labels) AS clusters
FROM cluster_labels
