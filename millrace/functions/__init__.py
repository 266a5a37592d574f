"""Column expressions shared by steps and jobs, implemented with built-in Spark functions only."""
