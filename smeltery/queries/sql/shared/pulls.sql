-- From responses. last_tries: the response that ends each page's attempts. asked: the pages that each pull requests.
tries AS (
    SELECT *, row_number() OVER (PARTITION BY pull_id, page ORDER BY cycle_at, response_id) AS attempt,
           coalesce(http_status = 200 AND doc IS NOT NULL, false) AS answered,
           coalesce(answered OR (http_status NOT IN (200, 429) AND http_status < 500), false) AS ends
    FROM responses
),
last_tries AS (
    SELECT * FROM tries WHERE attempt <= 3
    WINDOW page AS (PARTITION BY pull_id, page)
    QUALIFY attempt = coalesce(min(attempt) FILTER (ends) OVER page, max(attempt) OVER page)
),
announced AS (
    SELECT pull_id, try_cast(doc ->> '$.meta.total_pages' AS INTEGER) AS pages
    FROM last_tries
    WHERE page = 1 AND answered AND json_type(doc, '$.meta.total_pages') IN ('BIGINT', 'UBIGINT')
),
asked AS (
    SELECT pull_id, unnest(generate_series(1, greatest(pages, 1)))::INTEGER AS page
    FROM (SELECT DISTINCT pull_id FROM responses) LEFT JOIN announced USING (pull_id)
),
