SELECT * FROM suffix_pairs
