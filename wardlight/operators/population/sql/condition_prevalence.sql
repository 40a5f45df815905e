FROM {prevalence_of_all_labels} ORDER BY patients_affected DESC, condition_display LIMIT 10
