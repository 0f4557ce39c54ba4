"""Declare measures and compile their definitions into a single Spark plan."""
