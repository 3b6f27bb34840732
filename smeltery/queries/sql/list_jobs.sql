WITH
-- include: listing_matches
SELECT matches.*
FROM matches JOIN requests USING (request_id)
WHERE list_position > (page_no - 1) * page_size AND list_position <= page_no * page_size
