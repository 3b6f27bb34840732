WITH
-- include: fields_with_aliases
-- include: valid_records
-- include: pulls
walked AS (SELECT * FROM asked LEFT JOIN last_tries USING (pull_id, page)),
loaded AS (
    SELECT * FROM arrivals
    WHERE response_id IN (
        SELECT response_id FROM walked WHERE pull_id NOT IN (SELECT pull_id FROM walked WHERE answered IS NOT TRUE)
    )
)
SELECT * EXCLUDE (merge_action) FROM (
WITH
arrivals AS (SELECT * FROM loaded),
-- include: upserted_bronze
SELECT * FROM upserted
)
