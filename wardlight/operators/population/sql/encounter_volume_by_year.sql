SELECT left(encounter_start, 4) AS year, encounter_class, count(*) AS encounter_count
FROM encounters WHERE year IS NOT NULL GROUP BY ALL
