WITH
matches AS (
    SELECT row_number() OVER (ORDER BY data_atualizacao_dw DESC, id_enriquecimento) AS list_position, *
    FROM gold_enriquecimentos
    WHERE status_processamento = 'CONCLUIDO'
),
block AS (
    SELECT 1 AS page_no, 5 AS page_size, count(*) AS total_items, ceil(total_items / 5)::BIGINT AS total_pages,
           total_pages > 1 AS has_next, false AS has_previous
    FROM matches
)
SELECT * FROM block LEFT JOIN matches ON list_position <= 5
