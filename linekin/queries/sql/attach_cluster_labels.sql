SELECT rec_id, ps_product_id AS old_label, label AS ps_product_id, line_no AS label_line_no
FROM po_lines LEFT JOIN first_labels USING (rec_id)
