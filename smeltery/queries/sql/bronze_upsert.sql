WITH
-- include: usable_deliveries
-- include: upserted_bronze
SELECT * FROM upserted_now
