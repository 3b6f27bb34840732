-- include: records
-- texts: the job fields as text, with aliases resolved.
choices AS (
    SELECT *,
           list_transform(
               [['id_enriquecimento', 'id'], ['nome_workspace', 'workspace_name'],
                ['total_contatos', 'total_contacts'], ['tipo_contato', 'contact_type'],
                ['status_processamento', 'status'], ['data_criacao', 'created_at'],
                ['data_atualizacao', 'updated_at']],
               lambda pair: if(
                   coalesce(json_extract(record, pair[1])::VARCHAR, 'null')
                       IN ('null', '""', '0', '0.0', '-0.0', 'false'),
                   {text: json_extract_string(record, pair[2]), aliased: true},
                   {text: json_extract_string(record, pair[1]), aliased: false}
               )
           ) AS chosen
    FROM records
),
texts AS (
    SELECT *,
           chosen[1].text AS id_enriquecimento,
           record ->> 'id_workspace' AS id_workspace,
           chosen[2].text AS nome_workspace,
           chosen[3].text AS total_contatos,
           chosen[4].text AS tipo_contato,
           chosen[5].text AS status_processamento,
           chosen[6].text AS data_criacao,
           chosen[7].text AS data_atualizacao,
           len(list_filter(chosen, lambda c: c.aliased AND c.text IS NOT NULL))::INTEGER AS aliases_used
    FROM choices
),
