SELECT (SELECT count(id_enriquecimento) FROM bronze_enriquecimentos) AS bronze_count,
       (SELECT count(id_enriquecimento) FROM gold_enriquecimentos) AS gold_count,
       (SELECT count(id) FROM workflow_logs) AS logs_count,
       (SELECT count(*) FROM bronze_enriquecimentos ANTI JOIN gold_enriquecimentos USING (id_enriquecimento))
           AS missing_in_gold,
       (SELECT count(*) FROM gold_enriquecimentos ANTI JOIN bronze_enriquecimentos USING (id_enriquecimento))
           AS orphans_in_gold
