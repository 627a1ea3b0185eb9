"""Data quality checks and audits. A check returns its violating rows and passes if it has none."""
