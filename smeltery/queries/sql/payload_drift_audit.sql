WITH
payloads AS (
    SELECT *, CASE WHEN json_valid(payload_original) THEN payload_original END AS doc FROM bronze_enriquecimentos
),
fields AS (
    SELECT id_enriquecimento, doc,
           unnest(['nome_workspace', 'total_contatos', 'tipo_contato', 'status_processamento']) AS field_name,
           unnest([nome_workspace, total_contatos::VARCHAR, tipo_contato, status_processamento]) AS stored_value
    FROM payloads
    WHERE json_type(doc) = 'OBJECT'
)
SELECT id_enriquecimento, field_name,
       if(field_name = 'total_contatos' AND NOT json_exists(doc, '$.total_contatos'), '0', doc ->> field_name)
           AS payload_value,
       stored_value
FROM fields
WHERE payload_value IS DISTINCT FROM stored_value
