WITH
-- include: derived_bronze
SELECT id_enriquecimento,
       array_to_string(list_filter(
           json_keys(to_json(g))[2:13],
           lambda name: json_extract_string(to_json(g), name) IS DISTINCT FROM json_extract_string(to_json(d), name)
       ), ',') AS drifted_columns,
       CASE sign(epoch_us(g.data_atualizacao) - epoch_us(d.data_atualizacao))
            WHEN -1 THEN 'behind' WHEN 1 THEN 'ahead' WHEN 0 THEN 'same_time' ELSE 'unknown' END AS direction
FROM gold_enriquecimentos g JOIN derived d USING (id_enriquecimento)
WHERE drifted_columns <> ''
