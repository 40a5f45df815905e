SELECT table_name, record_id, sum(copies)::BIGINT AS n_rows, count(*) AS n_versions,
    concat_ws(',',
        if(count(DISTINCT [patient_id]) > 1, 'patient_id', NULL),
        if(count(DISTINCT [gender]) > 1, 'gender', NULL),
        if(count(DISTINCT [birth_date]) > 1, 'birth_date', NULL),
        if(count(DISTINCT [race]) > 1, 'race', NULL),
        if(count(DISTINCT [postal_code]) > 1, 'postal_code', NULL),
        if(count(DISTINCT [snomed_code]) > 1, 'snomed_code', NULL),
        if(count(DISTINCT [condition_display]) > 1, 'condition_display', NULL),
        if(count(DISTINCT [onset_date]) > 1, 'onset_date', NULL),
        if(count(DISTINCT [clinical_status]) > 1, 'clinical_status', NULL),
        if(count(DISTINCT [encounter_class]) > 1, 'encounter_class', NULL),
        if(count(DISTINCT [encounter_start]) > 1, 'encounter_start', NULL),
        if(count(DISTINCT [encounter_id]) > 1, 'encounter_id', NULL),
        if(count(DISTINCT [loinc_code]) > 1, 'loinc_code', NULL),
        if(count(DISTINCT [lab_display]) > 1, 'lab_display', NULL),
        if(count(DISTINCT [value]) > 1, 'value', NULL),
        if(count(DISTINCT [unit]) > 1, 'unit', NULL),
        if(count(DISTINCT [effective_date]) > 1, 'effective_date', NULL),
        if(count(DISTINCT [status]) > 1, 'status', NULL)
    ) AS differing_columns
FROM (SELECT *, count(*) AS copies FROM {stored_records} WHERE record_id IS NOT NULL GROUP BY ALL)
GROUP BY table_name, record_id
HAVING n_rows > 1
