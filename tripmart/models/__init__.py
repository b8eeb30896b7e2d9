"""Statistical models that are fitted by aggregation and applied as column expressions."""
