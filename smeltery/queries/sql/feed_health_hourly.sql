WITH
-- include: responses
marked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM responses later
        WHERE later.good AND later.pull_id = r.pull_id AND later.page = r.page
          AND (later.cycle_at, later.response_id) > (r.cycle_at, r.response_id)
    ) AS made_good
    FROM responses r
)
SELECT date_trunc('hour', cycle_at) AS hour_start, count(*) AS responses,
       count(*) FILTER (m.good) AS good,
       count(*) FILTER (http_status = 429) AS throttled,
       count(*) FILTER (NOT m.good AND http_status IS DISTINCT FROM 429) AS failed,
       count(*) FILTER (NOT m.good AND made_good) AS recovered,
       sum(m.record_count)::BIGINT AS record_count
FROM marked m
GROUP BY hour_start
