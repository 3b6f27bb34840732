WITH
-- include: usable_deliveries
-- include: inserted_bronze
SELECT * REPLACE (
    if(merge_action = 'inserted', TIMESTAMP '2025-04-07', dw_ingested_at) AS dw_ingested_at,
    if(merge_action = 'inserted', TIMESTAMP '2025-04-07', dw_updated_at) AS dw_updated_at
)
FROM inserted
