"""Column expressions used across the pipeline."""
