WITH
-- include: derived_bronze
SELECT * EXCLUDE (data_atualizacao_dw) FROM derived
