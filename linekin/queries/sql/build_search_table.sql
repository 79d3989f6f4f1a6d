SELECT * FROM search_rows
