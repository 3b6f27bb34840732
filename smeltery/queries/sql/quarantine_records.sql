WITH
-- include: fields_with_aliases
-- include: valid_records
SELECT response_id, pos, reasons, record_json
FROM checked
WHERE reasons <> ''
