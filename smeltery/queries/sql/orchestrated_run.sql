WITH
-- include: fields_with_aliases
-- include: valid_records
-- include: upserted_bronze
jobs AS (SELECT *, TIMESTAMP '2025-04-07' AS stamp FROM upserted_now),
-- include: derived
-- include: merge_by_load_time
SELECT * EXCLUDE (merge_action) FROM merged
