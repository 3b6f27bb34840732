WITH
-- include: usable_deliveries
marked AS (SELECT *, seq = min(seq) OVER (PARTITION BY id_enriquecimento) AS is_first FROM arrivals),
cycles AS (SELECT cycle_at, count(DISTINCT arrival_id) AS delivered FROM feed_records GROUP BY cycle_at)
SELECT cycle_at, count(seq) AS accepted, delivered - count(seq) AS rejected,
       count(*) FILTER (is_first) AS new_keys, (sum(new_keys) OVER (ORDER BY cycle_at))::BIGINT AS keys_so_far
FROM cycles LEFT JOIN marked USING (cycle_at)
GROUP BY cycle_at, delivered
