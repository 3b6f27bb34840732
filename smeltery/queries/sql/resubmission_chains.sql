WITH RECURSIVE
parents AS (
    SELECT j.id_enriquecimento, p.id_enriquecimento AS parent_id
    FROM bronze_enriquecimentos j LEFT JOIN bronze_enriquecimentos p
      ON p.status_processamento IN ('FAILED', 'CANCELED') AND p.data_criacao < j.data_criacao
     AND p.id_workspace = j.id_workspace AND p.tipo_contato = j.tipo_contato AND p.total_contatos = j.total_contatos
     AND p.data_atualizacao BETWEEN j.data_criacao - INTERVAL 24 HOUR AND j.data_criacao
    QUALIFY row_number() OVER (PARTITION BY j.id_enriquecimento ORDER BY p.data_atualizacao DESC, parent_id) = 1
),
chains AS (
    SELECT *, id_enriquecimento AS root_id, 1 AS attempt_no FROM parents WHERE parent_id IS NULL
    UNION ALL
    SELECT p.*, c.root_id, c.attempt_no + 1 FROM parents p JOIN chains c ON p.parent_id = c.id_enriquecimento
)
SELECT *, count(*) OVER (PARTITION BY root_id) AS family_size FROM chains
