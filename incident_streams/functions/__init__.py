"""Column expressions used inside the jobs (all built-in Spark functions)."""
