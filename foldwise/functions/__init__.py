"""Column expressions and linear algebra on small matrices of aggregates."""
