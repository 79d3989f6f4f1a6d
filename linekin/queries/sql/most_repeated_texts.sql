SELECT (row_number() OVER (ORDER BY count(*) DESC, embed_text))::INT AS text_rank, embed_text, count(*) AS line_count,
       count(DISTINCT trim(po_mstr_num, ' '))
           FILTER (NOT regexp_full_match(po_mstr_num, '(?i) *(none|null|n/a|na|nan|-|[.])? *')) AS order_count,
       count(DISTINCT trim(lp_yyyy_mm, ' '))
           FILTER (NOT regexp_full_match(lp_yyyy_mm, '(?i) *(none|null|n/a|na|nan|-|[.])? *')) AS month_count,
       count(*) / sum(count(*)) OVER () AS line_share
FROM usable_lines GROUP BY embed_text QUALIFY text_rank <= 100
