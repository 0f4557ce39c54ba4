"""Temporal and structural DataFrame operators that are independent of any specific measure."""
