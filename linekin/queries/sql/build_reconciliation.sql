fates AS (
    SELECT on_malformed, rec_id, label,
           CASE WHEN shifted AND on_malformed <> 'keep' THEN 'malformed'
                WHEN usable THEN 'indexable' WHEN NOT usable THEN 'unusable' END AS fate
    FROM (VALUES ('quarantine'), ('drop'), ('keep')) modes(on_malformed) LEFT JOIN judged_lines ON true
)

SELECT on_malformed, count(fate) AS bronze, count(*) FILTER (fate = 'malformed') AS malformed,
       if(on_malformed = 'quarantine', malformed, 0) AS quarantined,
       count(*) FILTER (fate = 'unusable') AS dropped_unusable,
       count(*) FILTER (fate = 'indexable') AS indexable,
       count(DISTINCT rec_id) FILTER (fate = 'indexable') AS distinct_ids,
       count(label) FILTER (fate = 'indexable') AS labelled, distinct_ids = indexable AS ids_unique
FROM fates GROUP BY on_malformed
