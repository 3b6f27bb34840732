WITH
gold AS (SELECT * FROM gold_enriquecimentos),
-- include: ranking
SELECT rank_no::INTEGER AS rank_no, * EXCLUDE (rank_no) FROM ranking WHERE rank_no <= 10
