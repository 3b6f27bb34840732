SELECT count(*) AS total_registros, count(categoria_tamanho_job) AS com_categoria,
       count(tempo_por_contato_minutos) AS com_tempo,
       total_registros - com_categoria AS categoria_null, total_registros - com_tempo AS tempo_null
FROM gold_enriquecimentos
