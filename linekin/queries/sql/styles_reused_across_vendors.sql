SELECT vendor_style, count(DISTINCT vendor_name) AS vendor_count, count(*) AS line_count,
       count(DISTINCT label) AS cluster_count
FROM usable_lines WHERE vendor_name IS NOT NULL AND vendor_style IS NOT NULL
GROUP BY vendor_style HAVING vendor_count > 1
