SELECT id_enriquecimento, data_atualizacao_dw, count(id) OVER (PARTITION BY id_enriquecimento) AS candidate_runs,
       id AS run_id, workflow_name, status AS run_status
FROM gold_enriquecimentos LEFT JOIN workflow_logs ON data_atualizacao_dw BETWEEN timestamp_inicio AND timestamp_fim
QUALIFY row_number() OVER (PARTITION BY id_enriquecimento ORDER BY timestamp_inicio DESC, id) = 1
