WITH
-- include: listed_gold
SELECT list_position::INTEGER AS list_position, left(id_enriquecimento, 8) || '...' AS short_id, nome_workspace,
       tipo_contato, status_processamento, lower(status_processamento) AS status_lower, total_contatos,
       categoria_tamanho_job, duracao_processamento_minutos,
       (SELECT ceil(count(*) / 20)::BIGINT FROM listed) AS total_pages
FROM listed
WHERE list_position <= 20
