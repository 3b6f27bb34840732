-- include: records
-- texts: the job fields as text, without aliases.
texts AS (
    SELECT *,
           record ->> 'id_enriquecimento' AS id_enriquecimento,
           record ->> 'id_workspace' AS id_workspace,
           record ->> 'nome_workspace' AS nome_workspace,
           if(json_exists(record, '$.total_contatos'), record ->> 'total_contatos', '0') AS total_contatos,
           record ->> 'tipo_contato' AS tipo_contato,
           record ->> 'status_processamento' AS status_processamento,
           record ->> 'data_criacao' AS data_criacao,
           record ->> 'data_atualizacao' AS data_atualizacao
    FROM records
),
