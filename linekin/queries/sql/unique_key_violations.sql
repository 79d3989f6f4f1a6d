distinct_counts AS (
    SELECT rec_id, count(*) AS distinct_lines
    FROM (SELECT * FROM po_lines
          UNION SELECT * EXCLUDE (change_id, change_type, committed_at, arrived_at)
          FROM po_line_changes WHERE change_type = 'insert')
    GROUP BY rec_id
)

SELECT rec_id, count(*) AS line_count, distinct_lines, count(*) FILTER (shifted) AS shifted_lines,
       count(*) FILTER (usable AND NOT shifted) > 1 AS breaks_index
FROM judged_images JOIN distinct_counts USING (rec_id)
WHERE coalesce(change_type, 'insert') = 'insert' AND trim(rec_id, ' ') <> ''
GROUP BY rec_id, distinct_lines HAVING line_count > 1
