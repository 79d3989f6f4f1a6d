SELECT *, 1 - edit_distance / greatest(length(style_a), length(style_b)) AS similarity FROM edit_pairs
