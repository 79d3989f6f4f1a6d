SELECT * FROM shifted_lines
