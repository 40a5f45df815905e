SELECT *,
    (rank() OVER (PARTITION BY year ORDER BY n_encounters) - 1) / count(*) OVER (PARTITION BY year)
        AS share_below,
    share_below >= 0.9 AS top_tenth
FROM (
    SELECT patient_id, left(encounter_start, 4) AS year, count(*) AS n_encounters
    FROM encounters WHERE patient_id IS NOT NULL AND year IS NOT NULL GROUP BY ALL
)
