positions AS (
    SELECT table_name, rec_id, vendor_name, vendor_style, product_description,
           count(*) OVER (PARTITION BY table_name) AS total_rows,
           row_number() OVER (PARTITION BY table_name ORDER BY rec_id NULLS FIRST, vendor_name NULLS FIRST,
                              vendor_style NULLS FIRST, product_description NULLS FIRST) AS row_position
    FROM (SELECT 'bronze' AS table_name, * FROM po_lines
          UNION ALL BY NAME SELECT 'quarantine' AS table_name, * FROM shifted_lines
          UNION ALL BY NAME SELECT index_variant AS table_name, * FROM variant_rows)
)

SELECT table_name, page, row_position, total_rows, rec_id, vendor_name, vendor_style, product_description
FROM positions, (VALUES ('first'), ('middle')) pages(page)
WHERE row_position - if(page = 'first', 0, total_rows // 2) BETWEEN 1 AND 25
