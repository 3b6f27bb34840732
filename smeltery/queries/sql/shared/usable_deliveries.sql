-- arrivals: each usable delivery once, numbered by seq.
arrivals AS (
    SELECT *,
           json_object(
               'id_enriquecimento', id_enriquecimento, 'id_workspace', id_workspace,
               'nome_workspace', nome_workspace, 'total_contatos', total_contatos,
               'tipo_contato', tipo_contato, 'status_processamento', status_processamento,
               'data_criacao', strftime(data_criacao, '%Y-%m-%dT%H:%M:%S.%f'),
               'data_atualizacao', strftime(data_atualizacao, '%Y-%m-%dT%H:%M:%S.%f')
           )::VARCHAR AS payload_original,
           row_number() OVER (ORDER BY cycle_at, arrival_id) AS seq
    FROM (SELECT DISTINCT * FROM feed_records)
    WHERE id_enriquecimento IS NOT NULL AND id_workspace IS NOT NULL
),
