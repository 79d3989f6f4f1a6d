changed AS (
    SELECT rec_id FROM (SELECT * FROM search_rows EXCEPT SELECT * FROM synced_rows)
    UNION SELECT rec_id FROM (SELECT * FROM synced_rows EXCEPT SELECT * FROM search_rows)
)

SELECT rec_id,
       CASE WHEN old_text IS NULL THEN 'insert' WHEN new_text IS NULL THEN 'delete' ELSE 'update' END AS change_kind,
       old_text, new_text, new_text IS NOT NULL AND new_text IS DISTINCT FROM old_text AS needs_embedding
FROM changed
LEFT JOIN (SELECT rec_id, min(embed_text) AS old_text FROM search_rows GROUP BY ALL) USING (rec_id)
LEFT JOIN (SELECT rec_id, min(embed_text) AS new_text FROM synced_rows GROUP BY ALL) USING (rec_id)
