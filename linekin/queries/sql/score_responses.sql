SELECT response_id, returned, matched, siblings, slots AS slots_available,
       if(slots = 0, 0, matched / slots) AS precision_at_k, matched > 0 AS hit, self_returned
FROM response_scores WHERE k = 3
