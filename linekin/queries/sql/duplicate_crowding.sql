heads AS (
    SELECT response_id, count(*) AS filled, count(*) FILTER (is_repeat) AS wasted
    FROM logged_hits WHERE place <= 5 GROUP BY response_id
)

SELECT index_variant, count(*) AS responses, coalesce(sum(filled), 0)::BIGINT AS filled_slots,
       coalesce(sum(wasted), 0)::BIGINT AS wasted_slots, wasted_slots / greatest(filled_slots, 1) AS wasted_share,
       count(*) FILTER (wasted = 4) AS fully_crowded
FROM responses LEFT JOIN heads USING (response_id) GROUP BY index_variant
