-- From versions. A version takes effect if it is its job's first, or later than all before and the first is timed.
effective AS (
    SELECT * FROM versions
    WINDOW earlier AS (
        PARTITION BY id_enriquecimento ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
    QUALIFY count(*) OVER earlier = 0
         OR (data_atualizacao > max(data_atualizacao) OVER earlier
             AND first_value(data_atualizacao) OVER earlier IS NOT NULL)
),
jobs AS (
    SELECT *, cycle_at AS stamp FROM effective ANTI JOIN gold_enriquecimentos USING (id_enriquecimento)
    QUALIFY seq = max(seq) OVER (PARTITION BY id_enriquecimento)
    UNION ALL
    SELECT *, cycle_at FROM versions SEMI JOIN gold_enriquecimentos USING (id_enriquecimento)
    QUALIFY row_number() OVER (PARTITION BY id_enriquecimento ORDER BY data_atualizacao DESC NULLS LAST, seq) = 1
),
-- include: derived
-- include: merge_by_source_time
