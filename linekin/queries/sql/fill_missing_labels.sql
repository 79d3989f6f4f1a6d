SELECT rec_id, vendor_name, vendor_style, main_label AS suggested_label,
       coalesce(votes, 0) AS votes, coalesce(voters, 0) AS voters
FROM usable_lines LEFT JOIN style_votes USING (vendor_name, vendor_style) WHERE label IS NULL
