WITH
-- include: derived_bronze
inspected AS (
    SELECT id_enriquecimento, id_workspace, is_stored,
           concat_ws(',', if(duracao_processamento_minutos IS NULL, 'duration', NULL),
                     if(tempo_por_contato_minutos IS NULL, 'per_contact', NULL),
                     if(categoria_tamanho_job IS NULL, 'band', NULL), if(tipo_contato IS NULL, 'type', NULL),
                     if(status_processamento = '', 'status', NULL)) AS gaps
    FROM (SELECT *, true AS is_stored FROM gold_enriquecimentos UNION ALL SELECT *, false FROM derived_nullable)
)
SELECT g.id_enriquecimento, g.id_workspace, g.gaps,
       CASE WHEN d.gaps IS NULL THEN 'no_source' WHEN d.gaps = '' THEN 'curable' ELSE 'still_incomplete' END
           AS outlook
FROM inspected g LEFT JOIN inspected d ON d.id_enriquecimento = g.id_enriquecimento AND NOT d.is_stored
WHERE g.is_stored AND g.gaps <> ''
