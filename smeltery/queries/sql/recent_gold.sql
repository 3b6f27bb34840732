WITH
-- include: listed_gold
SELECT list_position::INTEGER AS list_position, id_enriquecimento, nome_workspace, total_contatos, tipo_contato,
       status_processamento, categoria_tamanho_job AS categoria, tempo_por_contato_minutos AS tempo_min,
       data_atualizacao_dw
FROM listed
WHERE list_position <= 10
