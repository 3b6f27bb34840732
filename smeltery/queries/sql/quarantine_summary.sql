WITH
-- include: fields_with_aliases
-- include: valid_records
faults AS (SELECT *, unnest(string_split(reasons, ',')) AS reason FROM checked WHERE reasons <> '')
SELECT cycle_at::DATE AS cycle_day, reason, count(*) AS record_count,
       count(*) FILTER (reason = reasons) AS only_reason, count(DISTINCT response_id) AS responses,
       first(response_id ORDER BY cycle_at, response_id, pos) AS first_response_id,
       first(pos ORDER BY cycle_at, response_id, pos) AS first_pos
FROM faults
GROUP BY ALL
