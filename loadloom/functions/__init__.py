"""Column expressions for time arithmetic, CPU predicates, and the trace and wire formats."""
