SELECT id_workspace,
       (row_number() OVER (PARTITION BY id_workspace ORDER BY duracao_processamento_minutos DESC, id_enriquecimento))
           ::INTEGER AS rank_no,
       id_enriquecimento, status_processamento, total_contatos, duracao_processamento_minutos
FROM gold_enriquecimentos
WHERE duracao_processamento_minutos IS NOT NULL
QUALIFY rank_no <= 3
