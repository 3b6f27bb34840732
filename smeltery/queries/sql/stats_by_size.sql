WITH
gold AS (SELECT * FROM gold_enriquecimentos),
-- include: sections
SELECT group_value AS categoria_tamanho_job, quantidade, percentual, total_contatos, tempo_medio_minutos,
       (row_number() OVER (ORDER BY list_position(['PEQUENO', 'MEDIO', 'GRANDE'], group_value) NULLS LAST,
                                    group_value NULLS LAST))::INTEGER AS list_position
FROM sections
WHERE section = 'categoria'
