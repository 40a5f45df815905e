"""Statistical and machine learning models over the clinical tables, fitted with Spark SQL and MLlib."""
