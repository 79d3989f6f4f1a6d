SELECT query_id AS request_id,
       CASE WHEN rejected THEN 'rejected' WHEN len(r.conditions) = 0 THEN 'unfiltered' ELSE 'filtered' END AS status,
       len(r.conditions)::INT AS conditions,
       if(rejected, NULL, count(entry_no) FILTER (
           len([c FOR c IN r.conditions IF list_contains(c.allowed, filter_values[c.field_no])]) = len(r.conditions)
       )) AS matching_lines,
       matching_lines < count(entry_no) AS narrows
FROM requests r LEFT JOIN entries e ON e.index_variant = 'full'
GROUP BY query_id, rejected, len(r.conditions)
