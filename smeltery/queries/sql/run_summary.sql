WITH
runs AS (SELECT *, CASE WHEN json_valid(detalhes) THEN detalhes END AS doc FROM workflow_logs),
members AS (
    SELECT *,
           list_transform(
               ['$.ingestao.status', '$.processamento.status'],
               lambda path: if(json_type(doc, path) = 'VARCHAR', nullif(json_extract_string(doc, path), ''), NULL)
           ) AS statuses,
           list_transform(
               ['$.ingestao.registros_processados', '$.processamento.registros_gold'],
               lambda path: try_cast(regexp_extract(json_extract(doc, path), '^-?\d+$') AS BIGINT)
           ) AS counts
    FROM runs
)
SELECT id, workflow_name,
       coalesce(statuses[1], 'DESCONHECIDO') AS ingestao_status, coalesce(counts[1], 0) AS ingestao_registros,
       coalesce(statuses[2], 'DESCONHECIDO') AS processamento_status,
       coalesce(counts[2], 0) AS processamento_registros,
       ((epoch_us(timestamp_fim) - epoch_us(timestamp_inicio)) * 0.000001)::DECIMAL(20, 6) AS duracao_segundos,
       timestamp_fim AS timestamp_conclusao
FROM members
