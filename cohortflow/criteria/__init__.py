"""Clinical criteria shared across measures and reports."""
