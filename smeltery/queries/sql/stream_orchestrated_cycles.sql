WITH
-- include: fields_with_aliases
-- include: valid_records
jobs AS (
    SELECT * REPLACE (
               first_value(id_workspace) OVER job AS id_workspace,
               first_value(data_criacao) OVER job AS data_criacao,
               first_value(nome_workspace) OVER (PARTITION BY id_enriquecimento ORDER BY cycle_at, seq DESC)
                   AS nome_workspace
           ),
           cycle_at AS stamp
    FROM arrivals
    WINDOW job AS (PARTITION BY id_enriquecimento ORDER BY seq)
    QUALIFY lead(seq) OVER job IS NULL
),
-- include: derived
SELECT * FROM derived_nullable
