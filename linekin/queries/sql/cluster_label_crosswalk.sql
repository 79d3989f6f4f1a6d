label_pairs AS (
    SELECT ps_product_id AS old_label, label AS new_label, count(*) AS shared_lines
    FROM po_lines JOIN first_labels USING (rec_id)
    WHERE trim(ps_product_id, ' ') <> '' AND label IS NOT NULL
    GROUP BY ALL
)

SELECT *, (sum(shared_lines) OVER earlier)::BIGINT AS old_lines, (sum(shared_lines) OVER later)::BIGINT AS new_lines,
       CASE WHEN count(*) OVER earlier = 1 AND count(*) OVER later = 1 THEN 'same'
            WHEN count(*) OVER later = 1 THEN 'split'
            WHEN count(*) OVER earlier = 1 THEN 'merged' ELSE 'regrouped' END AS relation,
       row_number() OVER (PARTITION BY old_label ORDER BY shared_lines DESC, new_label) = 1 AS is_successor
FROM label_pairs WINDOW earlier AS (PARTITION BY old_label), later AS (PARTITION BY new_label)
