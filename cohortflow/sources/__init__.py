"""Readers and writers for FHIR R4: JSON documents, value sets and typed resource tables."""
