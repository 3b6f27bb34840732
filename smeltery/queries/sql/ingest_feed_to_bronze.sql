WITH
-- include: fields_with_aliases
-- include: valid_records
-- include: upserted_bronze
SELECT * EXCLUDE (merge_action) FROM upserted_now
