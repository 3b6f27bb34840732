WITH
-- include: listed_gold
SELECT list_position, ceil(list_position / 100)::BIGINT AS page_no, * EXCLUDE (list_position) FROM listed
