-- include: time_text
-- requests: the saved requests, parsed. matches: every job that each accepted one matches, numbered.
parsed AS (
    SELECT r.*,
           coalesce(nullif(try_cast(regexp_extract(page_text, '^[[:space:]]*([+-]?\d+)', 1) AS DOUBLE), 0), 1)
               AS page_no,
           least(coalesce(nullif(try_cast(regexp_extract(limit_text, '^[[:space:]]*([+-]?\d+)', 1) AS DOUBLE), 0), 20),
                 100) AS page_size,
           if(regexp_matches(data_inicio, pattern),
              try_cast(regexp_replace(data_inicio, pattern, '\1\2') AS TIMESTAMP), NULL) AS since,
           if(regexp_matches(data_fim, pattern),
              try_cast(regexp_replace(data_fim, pattern, '\1\2') AS TIMESTAMP), NULL) AS until
    FROM listing_requests r, time_text
),
requests AS (
    SELECT *,
           coalesce(page_no NOT BETWEEN 1 AND 2147483647 OR page_size < 0
                    OR (data_inicio <> '' AND since IS NULL) OR (data_fim <> '' AND until IS NULL), false) AS refused
    FROM parsed
),
matches AS (
    SELECT request_id,
           row_number() OVER (PARTITION BY request_id ORDER BY data_atualizacao_dw DESC, id_enriquecimento)
               AS list_position,
           g.*
    FROM requests r JOIN gold_enriquecimentos g
      ON coalesce(r.id_workspace, '') IN ('', g.id_workspace)
     AND coalesce(r.status_processamento, '') IN ('', g.status_processamento)
     AND coalesce(data_atualizacao_dw >= since, true)
     AND coalesce(data_atualizacao_dw <= until, true)
    WHERE NOT refused
),
