listed AS (
    SELECT row_number() OVER (ORDER BY data_atualizacao_dw DESC, id_enriquecimento) AS list_position, *
    FROM gold_enriquecimentos
),
