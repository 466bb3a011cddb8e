"""Data quality checks that determine whether a refresh can be approved, and audits of the source exports."""
