SELECT left(encounter_start, 4) AS year,
    count(*) FILTER (encounter_class = 'ambulatory') AS ambulatory,
    count(*) FILTER (encounter_class = 'emergency') AS emergency,
    count(*) FILTER (encounter_class = 'inpatient') AS inpatient,
    count(*) FILTER (encounter_class = 'wellness') AS wellness,
    count(*) - ambulatory - emergency - inpatient - wellness AS other_classes
FROM encounters WHERE year IS NOT NULL AND encounter_class IS NOT NULL
GROUP BY year
