"""Data quality checks as DataFrames: constraints, referential integrity, quality gates and business sanity checks."""
