SELECT year,
    sum(if(encounter_class = 'emergency', encounter_count, 0))::BIGINT AS ed_visits,
    sum(encounter_count)::BIGINT AS total_encounters,
    floor(1000 * ed_visits / total_encounters + 0.5) / 10 AS ed_rate_pct
FROM {encounter_volume_by_year}
GROUP BY year
