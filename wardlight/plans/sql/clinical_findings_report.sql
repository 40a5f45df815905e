-- One row per numeric cell of five results.
WITH cells(report, label_1, label_2, label_3, measure, n, figure) AS (
    SELECT 'condition_prevalence', condition_display, NULL, NULL,
        unnest(['patients_affected', 'prevalence_pct']),
        unnest([patients_affected, NULL]), unnest([NULL, prevalence_pct])
    FROM {condition_prevalence}
    UNION ALL
    SELECT 'encounter_volume_pivot', year, NULL, NULL,
        unnest(['ambulatory', 'emergency', 'inpatient', 'wellness', 'other_classes']),
        unnest([ambulatory, emergency, inpatient, wellness, other_classes]),
        unnest([NULL, NULL, NULL, NULL, NULL])
    FROM {encounter_volume_pivot}
    UNION ALL
    SELECT 'labs_by_cohort', group_, lab_display, unit,
        unnest(['n', 'avg_value']),
        unnest([n, NULL]), unnest([NULL, avg_value])
    FROM {labs_by_cohort}
    UNION ALL
    SELECT 'encounter_rate_by_condition', condition_display, NULL, NULL,
        unnest(['avg_encounters_per_patient']),
        unnest([NULL]), unnest([avg_encounters_per_patient])
    FROM {encounter_rate_by_condition}
    UNION ALL
    SELECT 'demographic_breakdown', race, gender, NULL,
        unnest(['n', 'pct']),
        unnest([n, NULL]), unnest([NULL, pct])
    FROM {demographic_breakdown}
)
FROM cells
