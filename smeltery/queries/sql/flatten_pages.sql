WITH
-- include: records
SELECT response_id, pos, pull_id, cycle_at, page,
       CASE coalesce(json_type(record), 'NULL') WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array'
            WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            ELSE 'number' END AS json_kind,
       if(json_type(record, '$.id_enriquecimento') = 'VARCHAR', record ->> 'id_enriquecimento', NULL) AS raw_id,
       record_json
FROM records
