WITH
-- include: usable_deliveries
marked AS (
    SELECT *, cycle_at = min(cycle_at) OVER (PARTITION BY id_enriquecimento)
              AND id_enriquecimento NOT IN (SELECT id_enriquecimento FROM bronze_enriquecimentos) AS is_new
    FROM arrivals
),
cycles AS (SELECT cycle_at, count(DISTINCT arrival_id) AS delivered FROM feed_records GROUP BY cycle_at)
SELECT regexp_replace(md5('ORQUESTRADOR_5MIN/' || cycle_at), '(.{8})(.{4}).(.{3}).(.{3})', '\1-\2-3\3-8\4-') AS id,
       'ORQUESTRADOR_5MIN' AS workflow_name, 'SUCESSO' AS status, cycle_at AS timestamp_inicio,
       count(seq)::INTEGER AS quantidade_processada, (delivered - count(seq))::INTEGER AS quantidade_erros,
       count(DISTINCT id_enriquecimento) FILTER (is_new) AS keys_inserted,
       count(DISTINCT id_enriquecimento) FILTER (NOT is_new) AS keys_updated
FROM cycles LEFT JOIN marked USING (cycle_at)
GROUP BY cycle_at, delivered
