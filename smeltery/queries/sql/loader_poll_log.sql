WITH
-- include: fields_as_sent
-- include: valid_records
polls AS (
    SELECT *, row_number() OVER (ORDER BY cycle_at, response_id) AS turn,
           coalesce(http_status = 200 AND len(json_keys(doc)) > 0, false) AS fetched
    FROM responses
    WHERE page = 1
    QUALIFY row_number() OVER (PARTITION BY pull_id ORDER BY cycle_at, response_id) = 1
),
unseen AS (
    SELECT id_enriquecimento, status_processamento, turn
    FROM arrivals JOIN polls USING (response_id) ANTI JOIN bronze_enriquecimentos USING (id_enriquecimento)
    QUALIFY seq = min(seq) OVER (PARTITION BY id_enriquecimento)
),
running AS (
    SELECT coalesce(turn, (SELECT min(turn) FROM polls WHERE fetched)) AS since,
           id_enriquecimento IN (SELECT id_enriquecimento FROM gold_enriquecimentos) AS known
    FROM (FROM bronze_enriquecimentos UNION ALL BY NAME FROM unseen)
    WHERE status_processamento = 'PROCESSING'
)
SELECT pull_id, cycle_at, http_status, if(fetched, 'SUCESSO', 'ERRO') AS status,
       (SELECT count(*) FROM unseen WHERE turn = p.turn) AS inserted,
       (SELECT count(*) FROM arrivals WHERE response_id = p.response_id)
           - (SELECT count(*) FROM unseen WHERE turn = p.turn) AS ignored,
       (SELECT count(*) FROM checked WHERE response_id = p.response_id AND reasons <> '') AS rejected,
       (SELECT count(*) FROM running WHERE since = p.turn AND NOT known) AS gold_inserted,
       (SELECT count(*) FROM running WHERE p.fetched AND (since < p.turn OR since = p.turn AND known)) AS gold_updated
FROM polls p
