"""Models trained with Spark ML on the same criteria that the measures use."""
