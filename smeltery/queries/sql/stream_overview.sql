WITH
-- include: gold_after_deliveries
-- include: sections
SELECT * FROM sections
