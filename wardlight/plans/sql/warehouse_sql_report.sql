-- One row per numeric cell of five results.
WITH cells(report, label_1, label_2, label_3, measure, n, figure) AS (
    SELECT 'condition_prevalence', condition_display, NULL, NULL,
        unnest(['patients_affected', 'prevalence_pct']),
        unnest([patients_affected, NULL]), unnest([NULL, prevalence_pct])
    FROM {prevalence_of_all_labels}
    UNION ALL
    SELECT 'emergency_rate_by_year', year, NULL, NULL,
        unnest(['ed_visits', 'total_encounters', 'ed_rate_pct']),
        unnest([ed_visits, total_encounters, NULL]), unnest([NULL, NULL, ed_rate_pct])
    FROM {emergency_rate_by_year}
    UNION ALL
    SELECT 'cohort_a1c_stats', NULL, NULL, NULL,
        unnest(['diabetic_patients_with_a1c', 'avg_a1c', 'min_a1c', 'max_a1c']),
        unnest([diabetic_patients_with_a1c, NULL, NULL, NULL]), unnest([NULL, avg_a1c, min_a1c, max_a1c])
    FROM {cohort_a1c_stats}
    UNION ALL
    SELECT 'high_utilizers', patient_id, gender, race,
        unnest(['n_encounters']),
        unnest([n_encounters]), unnest([NULL])
    FROM {high_utilizers}
    UNION ALL
    SELECT 'labs_per_encounter_class', encounter_class, NULL, NULL,
        unnest(['encounters', 'labs_ordered', 'labs_per_encounter']),
        unnest([encounters, labs_ordered, NULL]), unnest([NULL, NULL, labs_per_encounter])
    FROM {labs_per_encounter_class}
)
FROM cells
