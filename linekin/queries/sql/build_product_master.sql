placed_lines AS (
    SELECT usable_lines.*, component FROM usable_lines JOIN linked_products USING (embed_text)
)

usual_values AS (
    SELECT component, map(list(field_name), list(field_value)) AS usual
    FROM (
        SELECT component, field_name, field_value
        FROM placed_lines UNPIVOT (field_value FOR field_name IN (
            vendor_name, vendor_style, product_description, department_description, class_name, category_name, label))
        GROUP BY component, field_name, field_value
        QUALIFY row_number() OVER (PARTITION BY component, field_name ORDER BY count(*) DESC, field_value) = 1
    )
    GROUP BY component
)

SELECT first_text, entity_id, usual['vendor_name'] AS vendor_name, usual['vendor_style'] AS vendor_style,
       usual['product_description'] AS product_description, usual['department_description'] AS department_description,
       usual['class_name'] AS class_name, usual['category_name'] AS category_name, usual['label'] AS ps_product_id,
       vendor_styles, entity_products, entity_lines, order_count
FROM (
    SELECT component, min(embed_text) AS first_text, min(rec_id) AS entity_id,
           list_sort(list_distinct(list(vendor_style))) AS vendor_styles,
           count(DISTINCT embed_text) AS entity_products, count(*) AS entity_lines,
           count(DISTINCT trim(po_mstr_num, ' ')) FILTER (
               lower(trim(po_mstr_num, ' ')) NOT IN ('', 'none', 'null', 'n/a', 'na', 'nan', '-', '.')) AS order_count
    FROM placed_lines GROUP BY component
) LEFT JOIN usual_values USING (component)
