SELECT rec_id, vendor_name, vendor_style, coalesce(first_id, rec_id) AS group_id,
       coalesce(lines, 1) AS group_lines, coalesce(texts, 1) AS group_texts
FROM search_rows LEFT JOIN (
    SELECT vendor_name, vendor_style, min(rec_id) AS first_id, count(*) AS lines, count(DISTINCT embed_text) AS texts
    FROM search_rows GROUP BY ALL
) USING (vendor_name, vendor_style)
