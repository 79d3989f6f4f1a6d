SELECT coalesce(sum(lines), 0)::BIGINT AS labelled_lines, count(*) AS clusters, avg(lines) AS mean_lines,
       max(lines) AS max_lines, avg((lines = 1)::INT) AS singleton_share, median(texts)::DOUBLE AS median_texts,
       avg((texts = 1)::INT) AS one_text_share
FROM cluster_sizes
