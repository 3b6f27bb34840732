WITH
named AS (
    SELECT *, nfc_normalize(lower(trim(nome_workspace, ' '))) AS name_key,
           count(*) OVER (PARTITION BY id_workspace, nome_workspace) AS uses
    FROM bronze_enriquecimentos
    WHERE name_key <> '' AND data_atualizacao IS NOT NULL
)
SELECT id_workspace, name_key, first(nome_workspace ORDER BY uses DESC, nome_workspace) AS display_name,
       count(*) AS jobs, min(data_atualizacao) AS first_seen, max(data_atualizacao) AS last_seen,
       row_number() OVER (PARTITION BY id_workspace ORDER BY last_seen DESC, name_key) = 1 AS is_current
FROM named
GROUP BY id_workspace, name_key
