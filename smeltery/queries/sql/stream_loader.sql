WITH
-- include: fields_as_sent
-- include: valid_records
-- include: inserted_bronze
SELECT * EXCLUDE (merge_action) FROM inserted
