SELECT embed_text,
       (row_number() OVER (PARTITION BY embed_text ORDER BY score DESC, neighbour_rec_id, neighbour_text))::INT
           AS hit_rank,
       neighbour_rec_id, neighbour_text, score
FROM block_cosines QUALIFY hit_rank <= 3
