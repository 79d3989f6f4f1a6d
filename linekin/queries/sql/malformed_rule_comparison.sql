SELECT if(NOT regexp_full_match(trim(confidence_score, ' '), '([0-9]+([.][0-9]+)?)?'), 'malformed', 'sound')
           AS build_verdict,
       CASE WHEN confidence_score IS NULL THEN 'unknown'
            WHEN regexp_full_match(confidence_score, '[0-9]+([.][0-9]+)?') THEN 'sound'
            ELSE 'malformed' END AS documented_verdict,
       count(*) AS line_count, count(DISTINCT confidence_score) AS distinct_scores,
       count(*) FILTER (trim(confidence_score, ' ') = '1.0') AS full_confidence_lines
FROM po_lines GROUP BY ALL
