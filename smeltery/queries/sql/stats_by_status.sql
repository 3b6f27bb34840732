WITH
gold AS (SELECT * FROM gold_enriquecimentos),
-- include: sections
SELECT group_value AS status_processamento, quantidade, percentual, total_contatos, tempo_medio_minutos
FROM sections
WHERE section = 'status'
