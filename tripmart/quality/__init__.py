"""Data quality profiles, checks and audits. Failures are reported, never raised as exceptions."""
