WITH
-- include: gold_after_deliveries
SELECT * FROM gold
