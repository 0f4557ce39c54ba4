"""Population-level results: rates, outreach lists, cohort sizes and data-quality audits."""
