SELECT import_domestic, channel, po_pre_num, po_mstr_num, sku, vendor_name, vendor_style,
       concat(s.product_description[:-3], '"', regexp_replace(s.department_num, '"$', '')) AS product_description,
       s.department_description AS department_num, s.lp_yyyy_mm AS department_description,
       s.total_current_units AS lp_yyyy_mm, s.total_original_units AS total_current_units,
       s.total_ordered_units AS total_original_units, s.export_country AS total_ordered_units,
       s.buyer_name AS export_country, s.banner AS buyer_name, s.vendor_number AS banner,
       s.master_vendor_number AS vendor_number, s.con_can_date AS master_vendor_number,
       s.class_name AS con_can_date, s.category_name AS class_name, s.po_create_date AS category_name,
       s.source_region AS po_create_date, s.dc_num AS source_region, s.buyer_code AS dc_num,
       s.rec_id AS buyer_code, s.confidence_score AS rec_id, s.class_num AS confidence_score,
       s.category_num AS class_num, NULL::VARCHAR AS category_num, ps_product_id
FROM shifted_lines s
WHERE ends_with(s.product_description, '\"') AND regexp_full_match(trim(s.class_num, ' '), '[0-9]+([.][0-9]+)?')
