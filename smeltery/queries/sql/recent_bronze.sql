WITH
-- include: derived_bronze
SELECT (row_number() OVER (ORDER BY dw_updated_at DESC, id_enriquecimento))::INTEGER AS list_position,
       b.* EXCLUDE (payload_original, processado_gold, dw_ingested_at, dw_updated_at),
       duracao_processamento_minutos AS duracao_min, tempo_por_contato_minutos AS tempo_por_contato_min,
       categoria_tamanho_job AS categoria
FROM bronze_enriquecimentos b JOIN derived_nullable USING (id_enriquecimento)
QUALIFY list_position <= 1000
