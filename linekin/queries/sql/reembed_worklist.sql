SELECT embed_text, 'embed' AS action, count(*) AS line_count, min(rec_id) AS first_rec_id
FROM synced_rows ANTI JOIN search_rows USING (embed_text) GROUP BY embed_text
UNION ALL
SELECT embed_text, 'retire', count(*), min(rec_id)
FROM search_rows ANTI JOIN synced_rows USING (embed_text) GROUP BY embed_text
