"""Clinical records analytics on PySpark: turn FHIR bundles into quality-checked tables and findings."""

__version__ = "0.1.0"
