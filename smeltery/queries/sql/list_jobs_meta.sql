WITH
-- include: listing_matches
blocks AS (
    SELECT request_id, page_no::INTEGER AS page_no, page_size::INTEGER AS page_size,
           count(list_position) AS total_items, ceil(total_items / page_size)::BIGINT AS total_pages,
           page_no < total_pages AS has_next, page_no > 1 AS has_previous
    FROM requests LEFT JOIN matches USING (request_id)
    WHERE NOT refused
    GROUP BY request_id, page_no, page_size
)
SELECT request_id, refused, blocks.* EXCLUDE (request_id) FROM requests LEFT JOIN blocks USING (request_id)
