-- include: usable_deliveries
versions AS (SELECT * FROM arrivals),
-- include: merge_versions
gold AS (SELECT * EXCLUDE (merge_action) FROM merged),
