WITH
-- include: usable_deliveries
versions AS (SELECT * FROM arrivals),
-- include: spells
SELECT * EXCLUDE (next_status), valid_to IS NULL AS is_current FROM spells
