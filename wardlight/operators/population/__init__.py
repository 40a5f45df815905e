"""Population-level analytics: cohorts, prevalence, care utilization and study samples."""
