WITH
texts AS (
    SELECT cycle_at::DATE AS cycle_day, COLUMNS(* EXCLUDE (arrival_id, cycle_at))::VARCHAR
    FROM (SELECT DISTINCT * FROM feed_records)
),
cells AS (
    SELECT *, count(value) OVER (PARTITION BY cycle_day, field_name, value) AS frequency
    FROM texts UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (cycle_day))))
)
SELECT cycle_day, field_name, count(*) AS arrivals, count(*) - count(value) AS null_count,
       count(*) FILTER (regexp_full_match(value, ' *')) AS blank_count,
       count(DISTINCT value) AS distinct_count, max(frequency) AS top_count
FROM cells
GROUP BY ALL
