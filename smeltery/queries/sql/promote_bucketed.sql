WITH
-- include: derived_bronze
-- include: merge_by_source_time
SELECT * FROM merged
