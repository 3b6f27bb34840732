SELECT id_enriquecimento, id_workspace, status_processamento, categoria_tamanho_job,
       (row_number() OVER (stratum ORDER BY sha256(id_enriquecimento), id_enriquecimento))::INTEGER AS draw_no,
       count(*) OVER stratum AS stratum_size
FROM gold_enriquecimentos
WINDOW stratum AS (PARTITION BY status_processamento, categoria_tamanho_job)
QUALIFY draw_no <= 10
