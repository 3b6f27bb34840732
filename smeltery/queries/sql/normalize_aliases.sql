WITH
-- include: fields_with_aliases
SELECT response_id, pos, id_enriquecimento, id_workspace, nome_workspace, total_contatos, tipo_contato,
       status_processamento, data_criacao, data_atualizacao, aliases_used
FROM texts
WHERE json_type(record) = 'OBJECT'
