SELECT unnest(['Bronze', 'Gold', 'Logs']) AS tabela,
       unnest([(SELECT count(*) FROM bronze_enriquecimentos), (SELECT count(*) FROM gold_enriquecimentos),
               (SELECT count(*) FROM workflow_logs)]) AS quantidade
