WITH
tested AS (
    SELECT id_workspace, id_enriquecimento, count(*) OVER (PARTITION BY id_workspace) AS workspace_rows,
           tipo_contato IN ('PERSON', 'COMPANY')
               OR status_processamento IN ('PROCESSING', 'COMPLETED', 'FAILED', 'CANCELED') AS untranslated,
           processamento_sucesso <> (status_processamento = 'CONCLUIDO') AS success_flag,
           necessita_reprocessamento <> (status_processamento IN ('FALHOU', 'CANCELADO')) AS reprocess_flag,
           status_processamento = 'CONCLUIDO' AND duracao_processamento_minutos = 0
               AND data_atualizacao >= data_criacao + INTERVAL 1 SECOND AS forced_complete,
           data_atualizacao < data_criacao AS time_reversed,
           total_contatos <= 0 AS no_contacts
    FROM gold_enriquecimentos
)
SELECT id_workspace, rule_name, count(*) AS violations,
       round((100000 * violations // workspace_rows) * 0.001, 2)::DECIMAL(5, 2) AS percentual,
       min(id_enriquecimento) AS example_id
FROM tested UNPIVOT (
    broken FOR rule_name IN (untranslated, success_flag, reprocess_flag, forced_complete, time_reversed, no_contacts)
)
WHERE broken
GROUP BY id_workspace, rule_name, workspace_rows
