WITH
-- include: responses
-- include: pulls
walked AS (SELECT * FROM asked LEFT JOIN last_tries USING (pull_id, page))
SELECT pull_id, page, coalesce(attempt, 0)::INTEGER AS attempts, coalesce(answered, false) AS fetched,
       if(answered, response_id, NULL) AS response_id, coalesce(record_count, 0) AS record_count
FROM walked
