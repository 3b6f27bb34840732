WITH
gold AS (SELECT * FROM gold_enriquecimentos),
-- include: ranking
SELECT * FROM ranking
