SELECT if(upper(import_domestic) IN ('IMPORT', 'DOMESTIC'), upper(import_domestic), 'OTHER') AS trade_flag,
       count(*) AS line_count, line_count - count(export_country) AS missing_lines,
       count(*) FILTER (regexp_full_match(export_country, '[A-Z]{3}')) AS iso3_lines,
       line_count - missing_lines - iso3_lines AS free_text_lines, missing_lines / line_count AS missing_share,
       count(export_country) - count(text_country) AS gated_lines
FROM usable_lines GROUP BY trade_flag
