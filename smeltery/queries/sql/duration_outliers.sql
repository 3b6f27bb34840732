WITH
-- include: peer_durations
SELECT id_enriquecimento, id_workspace, j.tipo_contato, j.categoria_tamanho_job, duracao_processamento_minutos,
       (4 * durations[(3 * n + 3) // 4] - 3 * durations[(n + 3) // 4])::DECIMAL(12, 2) AS fence_minutes
FROM measured j JOIN peers p
  ON p.tipo_contato IS NOT DISTINCT FROM j.tipo_contato
 AND p.categoria_tamanho_job IS NOT DISTINCT FROM j.categoria_tamanho_job
WHERE duracao_processamento_minutos > fence_minutes
