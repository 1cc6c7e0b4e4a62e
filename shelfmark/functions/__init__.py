"""Column expressions and join helpers shared across the package."""
