"""Column expressions. Each measure is defined once here, from built-in functions only."""
