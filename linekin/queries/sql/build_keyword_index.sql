SELECT token, embed_text, tf AS term_count, length AS text_length, df AS product_frequency
FROM postings JOIN entries USING (index_variant, entry_no) WHERE index_variant = 'dedupe'
