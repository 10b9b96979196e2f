"""Column builders: null-safe arithmetic, allocation rules and helpers shared by all jobs."""
