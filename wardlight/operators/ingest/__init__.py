"""Convert between FHIR bundles and flat tables."""
