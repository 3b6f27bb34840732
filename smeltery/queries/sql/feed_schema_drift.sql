WITH
-- include: records
members AS (
    SELECT cycle_at, unnest(json_keys(record)) AS field_name, unnest(json_type(record, '$.*')) AS kind
    FROM records
    WHERE json_type(record) = 'OBJECT'
)
SELECT field_name,
       CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('OBJECT', 'ARRAY', 'BOOLEAN', 'NULL') THEN lower(kind)
            ELSE 'number' END AS json_kind,
       CASE WHEN field_name IN ('id_enriquecimento', 'id_workspace', 'nome_workspace', 'total_contatos',
                                'tipo_contato', 'status_processamento', 'data_criacao', 'data_atualizacao')
            THEN 'job_field'
            WHEN field_name IN ('id', 'workspace_name', 'total_contacts', 'contact_type', 'status',
                                'created_at', 'updated_at')
            THEN 'alias' ELSE 'unknown' END AS field_role,
       count(*) AS record_count, min(cycle_at) AS first_seen, max(cycle_at) AS last_seen
FROM members
GROUP BY ALL
