WITH
-- include: fields_as_sent
-- include: valid_records
SELECT response_id, pos, * EXCLUDE (response_id, pos, page, cycle_at, seq),
       false AS processado_gold, cycle_at AS dw_ingested_at, cycle_at AS dw_updated_at
FROM arrivals
