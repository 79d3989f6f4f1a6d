SELECT CASE WHEN shifted THEN 'shifted' WHEN coalesce(trim(rec_id, ' '), '') = '' THEN 'blank_id'
            WHEN line_no IS NULL THEN 'absent_from_file' WHEN f.label IS NULL THEN 'blank_label'
            ELSE 'labelled' END AS outcome,
       count(*) AS line_count, count(*) / (SELECT count(*) FROM po_lines) AS line_share
FROM judged_lines LEFT JOIN first_labels f USING (rec_id) GROUP BY outcome
