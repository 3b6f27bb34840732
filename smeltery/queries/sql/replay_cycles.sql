WITH
-- include: usable_deliveries
-- include: upserted_bronze
versions AS (
    SELECT a.* REPLACE (b.id_workspace AS id_workspace, b.data_criacao AS data_criacao)
    FROM arrivals a JOIN upserted b USING (id_enriquecimento)
    QUALIFY seq = max(seq) OVER (PARTITION BY id_enriquecimento, cycle_at)
),
-- include: merge_versions
SELECT * EXCLUDE (merge_action) FROM merged
