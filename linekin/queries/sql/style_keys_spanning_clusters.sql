SELECT vendor_name, vendor_style, cluster_count, voters AS line_count, main_label, voters - votes AS minority_lines
FROM style_votes WHERE cluster_count > 1
