-- From jobs, which have a stamp. derived: their Gold rows. derived_nullable: no band for an unknown count.
-- DuckDB divides decimals as doubles, so quotients are cut off as integers one place further and then rounded.
derived AS (
    SELECT id_enriquecimento, id_workspace, nome_workspace, total_contatos,
           CASE j.tipo_contato WHEN 'PERSON' THEN 'PESSOA' WHEN 'COMPANY' THEN 'EMPRESA' ELSE j.tipo_contato END
               AS tipo_contato,
           coalesce(
               MAP {'PROCESSING': 'EM_PROCESSAMENTO', 'COMPLETED': 'CONCLUIDO',
                    'FAILED': 'FALHOU', 'CANCELED': 'CANCELADO'}[j.status_processamento],
               j.status_processamento
           ) AS status_processamento,
           data_criacao, data_atualizacao,
           try_cast(round((micros // 60000) * 0.001, 2) AS DECIMAL(10, 2)) AS duracao_processamento_minutos,
           try_cast(if(total_contatos > 0, round((micros // (600::BIGINT * total_contatos)) * 0.00001, 4), 0)
                    AS DECIMAL(10, 4)) AS tempo_por_contato_minutos,
           j.status_processamento = 'COMPLETED' AS processamento_sucesso,
           CASE WHEN total_contatos < 100 THEN 'PEQUENO' WHEN total_contatos <= 500 THEN 'MEDIO'
                WHEN total_contatos <= 1000 THEN 'GRANDE' ELSE 'MUITO_GRANDE' END AS categoria_tamanho_job,
           j.status_processamento IN ('FAILED', 'CANCELED') AS necessita_reprocessamento,
           stamp AS data_atualizacao_dw
    FROM (SELECT *, epoch_us(data_atualizacao) - epoch_us(data_criacao) AS micros FROM jobs) j
),
derived_nullable AS (
    SELECT * REPLACE (if(total_contatos IS NULL, NULL, categoria_tamanho_job) AS categoria_tamanho_job)
    FROM derived
),
