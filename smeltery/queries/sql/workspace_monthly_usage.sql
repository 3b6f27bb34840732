WITH
months AS (
    SELECT id_workspace, date_trunc('month', data_criacao)::DATE AS month_start,
           count(*) FILTER (status_processamento = 'CONCLUIDO') AS concluido,
           count(*) FILTER (status_processamento = 'FALHOU') AS falhou,
           count(*) FILTER (status_processamento = 'CANCELADO') AS cancelado,
           count(*) FILTER (status_processamento = 'EM_PROCESSAMENTO') AS em_processamento,
           count(*) - concluido - falhou - cancelado - em_processamento AS outros,
           sum(if(processamento_sucesso AND total_contatos > 0, total_contatos, 0))::BIGINT AS contacts_delivered
    FROM gold_enriquecimentos
    WHERE data_criacao IS NOT NULL
    GROUP BY id_workspace, month_start
)
SELECT m.*, m.contacts_delivered - p.contacts_delivered AS contacts_change
FROM months m LEFT JOIN months p
  ON p.id_workspace = m.id_workspace AND p.month_start + INTERVAL 1 MONTH = m.month_start
