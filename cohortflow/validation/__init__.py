"""Validate JSON resources against the FHIR R4 schema."""
