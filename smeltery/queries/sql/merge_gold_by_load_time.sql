WITH
-- include: derived_bronze
-- include: merge_by_load_time
SELECT * FROM merged
