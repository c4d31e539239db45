"""Models trained with distributed Spark jobs."""
