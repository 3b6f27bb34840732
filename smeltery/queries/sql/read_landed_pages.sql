WITH
-- include: responses
members AS (
    SELECT *,
           list_transform(
               ['$.meta.page', '$.meta.limit', '$.meta.total_items', '$.meta.total_pages', '$.retry_after'],
               lambda path: if(json_type(doc, path) IN ('BIGINT', 'UBIGINT'), json_extract_string(doc, path), NULL)
           ) AS integers,
           list_transform(
               ['$.meta.has_next', '$.meta.has_previous'],
               lambda path: if(json_type(doc, path) = 'BOOLEAN', json_extract_string(doc, path) = 'true', NULL)
           ) AS flags
    FROM responses
)
SELECT response_id,
       CASE WHEN http_status IS NULL THEN 'no_answer' WHEN http_status = 429 THEN 'throttled'
            WHEN http_status <> 200 THEN 'http_error' WHEN doc IS NULL THEN 'malformed'
            WHEN record_count = 0 THEN 'no_data' ELSE 'ok' END AS outcome,
       record_count,
       try_cast(integers[1] AS INTEGER) AS meta_page, try_cast(integers[2] AS INTEGER) AS meta_limit,
       try_cast(integers[3] AS BIGINT) AS total_items, try_cast(integers[4] AS INTEGER) AS total_pages,
       flags[1] AS has_next, flags[2] AS has_previous, try_cast(integers[5] AS INTEGER) AS retry_after
FROM members
