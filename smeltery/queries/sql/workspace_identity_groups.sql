WITH RECURSIVE
pairs AS (
    SELECT id_enriquecimento, id_workspace FROM feed_records
    WHERE id_enriquecimento IS NOT NULL AND id_workspace IS NOT NULL
    UNION
    SELECT id_enriquecimento, id_workspace FROM bronze_enriquecimentos
),
links AS (SELECT DISTINCT a.id_workspace AS here, b.id_workspace AS there FROM pairs a JOIN pairs b USING (id_enriquecimento)),
reachable AS (
    SELECT here, there FROM links
    UNION
    SELECT r.here, l.there FROM reachable r JOIN links l ON l.here = r.there
),
members AS (SELECT here AS id_workspace, min(there) AS group_id, count(*) AS group_size FROM reachable GROUP BY here),
sizes AS (
    SELECT group_id, count(DISTINCT id_enriquecimento) AS group_jobs
    FROM members JOIN pairs USING (id_workspace)
    GROUP BY group_id
)
SELECT members.*, group_jobs FROM members JOIN sizes USING (group_id)
