-- responses: each response once, with its body as doc if that is a JSON object.
documents AS (
    SELECT DISTINCT *,
           CASE WHEN json_valid(body) THEN CASE WHEN json_type(body) = 'OBJECT' THEN body END END AS doc
    FROM feed_pages
),
responses AS (
    SELECT *,
           coalesce(http_status = 200 AND json_type(doc, '$.data') = 'ARRAY', false) AS good,
           if(good, json_array_length(doc, '$.data'), 0)::INTEGER AS record_count
    FROM documents
),
