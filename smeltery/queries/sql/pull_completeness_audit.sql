WITH
-- include: responses
firsts AS (
    SELECT pull_id, page, record_count,
           try_cast(regexp_extract(json_extract(doc, '$.meta.total_pages'), '^\d+$') AS BIGINT) AS total_pages,
           try_cast(regexp_extract(json_extract(doc, '$.meta.total_items'), '^\d+$') AS BIGINT) AS total_items
    FROM responses
    WHERE good
    QUALIFY row_number() OVER (PARTITION BY pull_id, page ORDER BY cycle_at, response_id) = 1
),
pulls AS (
    SELECT pull_id, max(total_pages) AS pages_expected, count(page) AS pages_received, list(page) AS pages,
           max(total_items) AS items_expected, coalesce(sum(record_count), 0)::BIGINT AS records_received
    FROM (SELECT DISTINCT pull_id FROM responses) LEFT JOIN firsts USING (pull_id)
    GROUP BY pull_id
)
SELECT pull_id, pages_expected, pages_received,
       pages_expected - len(list_filter(pages, lambda page: page BETWEEN 1 AND pages_expected)) AS pages_missing,
       items_expected, records_received,
       coalesce(pages_missing = 0 AND records_received = items_expected, false) AS is_complete
FROM pulls
