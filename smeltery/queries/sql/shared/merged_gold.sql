-- From changes. merged: Gold with them applied.
merged AS (
    SELECT *, 'unchanged' AS merge_action FROM gold_enriquecimentos ANTI JOIN changes USING (id_enriquecimento)
    UNION ALL BY NAME
    SELECT * FROM changes
),
