-- jobs: Bronze, stamped with the run time.
jobs AS (SELECT *, TIMESTAMP '2025-04-07' AS stamp FROM bronze_enriquecimentos),
-- include: derived
