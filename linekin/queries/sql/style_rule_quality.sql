found AS (
    SELECT unnest(['suffix', 'either']) AS rule_name, vendor_name, root_style AS style_a, variant_style AS style_b
    FROM suffix_pairs
    UNION SELECT unnest(['edit_2', 'either']), vendor_name, style_a, style_b FROM edit_pairs
    UNION SELECT 'edit_1', vendor_name, style_a, style_b FROM edit_pairs WHERE edit_distance = 1
)

judged_pairs AS (
    SELECT rule_name, a.main_label = b.main_label AS correct
    FROM found
    JOIN style_votes a ON a.vendor_name = found.vendor_name AND a.vendor_style = style_a
    JOIN style_votes b ON b.vendor_name = found.vendor_name AND b.vendor_style = style_b
)

SELECT rule_name, true_pairs, count(correct) AS found_pairs, count(*) FILTER (correct) AS correct_pairs,
       correct_pairs / greatest(found_pairs, 1) AS pair_precision,
       correct_pairs / greatest(true_pairs, 1) AS pair_recall
FROM (SELECT unnest(['suffix', 'edit_1', 'edit_2', 'either']) AS rule_name,
             coalesce(sum(n * (n - 1) // 2), 0)::BIGINT AS true_pairs
      FROM (SELECT count(*) AS n FROM style_votes GROUP BY main_label))
LEFT JOIN judged_pairs USING (rule_name) GROUP BY rule_name, true_pairs
