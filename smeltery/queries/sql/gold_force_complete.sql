WITH
running AS (SELECT * FROM bronze_enriquecimentos WHERE status_processamento = 'PROCESSING'),
-- include: force_complete
SELECT * FROM merged
