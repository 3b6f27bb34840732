WITH
-- include: fields_with_aliases
-- include: valid_records
letters AS (SELECT 'ABCDEFGHIJKLMNOPQRSTUVWXYZ' AS capitals, 'abcdefghijklmnopqrstuvwxyz' AS small),
requested AS (
    SELECT translate(id_enriquecimento, capitals, small) AS job, min(requested_at) AS requested_at
    FROM delete_requests, letters
    GROUP BY ALL
),
delivered AS (
    SELECT translate(id_enriquecimento, capitals, small) AS job, max(cycle_at) AS last_delivered_at
    FROM (FROM feed_records UNION ALL BY NAME FROM arrivals), letters
    WHERE id_workspace IS NOT NULL
    GROUP BY ALL
),
orphans AS (
    SELECT translate(id_enriquecimento, capitals, small) AS job
    FROM gold_enriquecimentos, letters
    WHERE id_enriquecimento NOT IN (SELECT id_enriquecimento FROM bronze_enriquecimentos)
)
SELECT job AS id_enriquecimento, requested_at, last_delivered_at, job IN (SELECT job FROM orphans) AS orphan_in_gold,
       (last_delivered_at > requested_at) IS TRUE AS delivered_since
FROM requested LEFT JOIN delivered USING (job)
WHERE job IN (SELECT job FROM orphans) OR delivered_since
