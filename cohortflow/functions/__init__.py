"""Column expressions for clinical values: times, ages, codes, references and extensions."""
