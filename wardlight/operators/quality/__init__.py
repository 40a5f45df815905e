"""Data quality: graded checks, detailed audits, profiling and key constraint enforcement."""
