SELECT coalesce(sum(n), 0)::BIGINT AS line_count, count(*) AS distinct_texts, coalesce(max(n), 0) AS max_repeats,
       count(*) FILTER (n > 1) AS repeated_texts,
       (line_count - distinct_texts) / greatest(line_count, 1) AS redundant_share,
       coalesce(sum(n) FILTER (n > 1), 0) / greatest(line_count, 1) AS twinned_share
FROM (SELECT count(*) AS n FROM search_rows GROUP BY embed_text)
