changes AS (
    SELECT *, 'inserted' AS merge_action
    FROM derived_nullable ANTI JOIN gold_enriquecimentos USING (id_enriquecimento)
    UNION ALL
    SELECT d.* REPLACE (g.id_workspace AS id_workspace, g.nome_workspace AS nome_workspace), 'updated'
    FROM derived_nullable d JOIN jobs b USING (id_enriquecimento) JOIN gold_enriquecimentos g USING (id_enriquecimento)
    WHERE b.dw_updated_at > g.data_atualizacao_dw
),
-- include: merged_gold
