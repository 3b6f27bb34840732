WITH
-- include: derived_bronze
SELECT categoria_tamanho_job AS canonical_band,
       if(total_contatos IS NULL, NULL, canonical_band) AS nullable_band,
       CASE total_contatos WHEN 500 THEN 'GRANDE' WHEN 1000 THEN 'MUITO_GRANDE' ELSE canonical_band END
           AS half_open_band,
       count(*) AS jobs, count(DISTINCT id_workspace) AS workspaces,
       (total_contatos NOT IN (500, 1000)) IS TRUE AS agree
FROM derived
GROUP BY ALL
