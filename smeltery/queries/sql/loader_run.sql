WITH
-- include: fields_as_sent
-- include: valid_records
loaded AS (
    SELECT * FROM bronze_enriquecimentos
    UNION ALL BY NAME
    SELECT * FROM arrivals ANTI JOIN bronze_enriquecimentos USING (id_enriquecimento)
    WHERE page = 1
    QUALIFY seq = min(seq) OVER (PARTITION BY id_enriquecimento)
),
running AS (SELECT * FROM loaded WHERE status_processamento = 'PROCESSING'),
-- include: force_complete
SELECT * EXCLUDE (merge_action) FROM merged
