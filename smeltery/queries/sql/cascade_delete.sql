WITH
alphabet AS (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals),
erased AS (
    SELECT b.id_enriquecimento
    FROM bronze_enriquecimentos b, delete_requests r, alphabet
    WHERE lower(b.id_enriquecimento) = lower(r.id_enriquecimento)
      AND translate(b.id_enriquecimento, capitals, lower(capitals))
        = translate(r.id_enriquecimento, capitals, lower(capitals))
)
SELECT 'Bronze' AS tabela, id_enriquecimento, id_workspace, status_processamento
FROM bronze_enriquecimentos ANTI JOIN erased USING (id_enriquecimento)
UNION ALL
SELECT 'Gold', id_enriquecimento, id_workspace, status_processamento
FROM gold_enriquecimentos ANTI JOIN erased USING (id_enriquecimento)
