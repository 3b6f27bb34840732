WITH
-- include: usable_deliveries
-- include: upserted_bronze
SELECT * EXCLUDE (merge_action) FROM upserted
