SELECT rec_id,
       CASE WHEN ids.rec_id IS NULL THEN 'orphan' WHEN embedding IS NULL THEN 'missing'
            WHEN len(embedding) <> 32 THEN 'wrong_length'
            WHEN len([x FOR x IN embedding IF isfinite(x)]) < 32 THEN 'not_finite'
            WHEN len([x FOR x IN embedding IF x <> 0]) = 0 THEN 'zero' END AS problem
FROM (SELECT DISTINCT rec_id FROM search_rows) ids FULL JOIN line_vectors USING (rec_id)
WHERE problem IS NOT NULL
