"""Idempotent batch jobs that read input paths and write output tables."""
