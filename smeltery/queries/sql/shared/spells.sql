-- From versions. spells: each job's runs of equal statuses in source time.
kept AS (
    SELECT * FROM versions WHERE data_atualizacao IS NOT NULL
    QUALIFY seq = min(seq) OVER (PARTITION BY id_enriquecimento, data_atualizacao)
),
starts AS (
    SELECT * FROM kept
    WINDOW job AS (PARTITION BY id_enriquecimento ORDER BY data_atualizacao)
    QUALIFY row_number() OVER job = 1 OR status_processamento IS DISTINCT FROM lag(status_processamento) OVER job
),
spells AS (
    SELECT id_enriquecimento, (row_number() OVER job)::INTEGER AS spell_no, status_processamento,
           data_atualizacao AS valid_from, lead(data_atualizacao) OVER job AS valid_to,
           lead(status_processamento) OVER job AS next_status
    FROM starts
    WINDOW job AS (PARTITION BY id_enriquecimento ORDER BY data_atualizacao)
),
