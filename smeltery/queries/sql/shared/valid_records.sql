-- include: time_text
-- From texts. checked: every record with its faults. arrivals: the valid ones, typed and numbered by seq.
typed AS (
    SELECT texts.*,
           if(regexp_full_match(total_contatos, '[+-]?[0-9]+'), try_cast(total_contatos AS INTEGER), NULL)
               AS contacts,
           if(regexp_matches(data_criacao, pattern),
              try_cast(regexp_replace(data_criacao, pattern, '\1\2') AS TIMESTAMP), NULL) AS created,
           if(regexp_matches(data_atualizacao, pattern),
              try_cast(regexp_replace(data_atualizacao, pattern, '\1\2') AS TIMESTAMP), NULL) AS updated
    FROM texts, time_text
),
checked AS (
    SELECT *,
           if(json_type(record) = 'OBJECT', concat_ws(',',
               if(regexp_full_match(id_enriquecimento, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'),
                  NULL, 'bad_id'),
               if(length(id_workspace) <= 255, NULL, 'bad_workspace'),
               if(length(nome_workspace) > 500, 'long_name', NULL),
               if(total_contatos IS NOT NULL AND contacts IS NULL, 'bad_count', NULL),
               if(length(tipo_contato) > 50, 'long_type', NULL),
               if(length(status_processamento) > 50, 'long_status', NULL),
               if(data_criacao IS NOT NULL AND created IS NULL, 'bad_created', NULL),
               if(data_atualizacao IS NOT NULL AND updated IS NULL, 'bad_updated', NULL)
           ), 'not_object') AS reasons
    FROM typed
),
arrivals AS (
    SELECT lower(id_enriquecimento) AS id_enriquecimento, id_workspace, nome_workspace,
           contacts AS total_contatos, tipo_contato, status_processamento,
           created AS data_criacao, updated AS data_atualizacao,
           record_json AS payload_original, response_id, pos, page, cycle_at,
           row_number() OVER (ORDER BY cycle_at, response_id, pos) AS seq
    FROM checked
    WHERE reasons = ''
),
