WITH
-- include: gold_after_deliveries
-- include: ranking
SELECT * EXCLUDE (rank_no) FROM ranking
