SELECT id_enriquecimento, id_workspace, status_processamento, total_contatos, data_atualizacao,
       row_number() OVER queue AS queue_position,
       coalesce(sum(total_contatos) OVER (queue ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)::BIGINT
           AS contacts_ahead
FROM gold_enriquecimentos f
WHERE necessita_reprocessamento AND NOT EXISTS (
    SELECT 1 FROM gold_enriquecimentos s
    WHERE s.processamento_sucesso AND s.id_enriquecimento <> f.id_enriquecimento
      AND s.id_workspace = f.id_workspace AND s.tipo_contato = f.tipo_contato AND s.total_contatos = f.total_contatos
      AND s.data_criacao BETWEEN f.data_atualizacao AND f.data_atualizacao + INTERVAL 24 HOUR
)
WINDOW queue AS (PARTITION BY id_workspace ORDER BY data_atualizacao NULLS LAST, id_enriquecimento)
