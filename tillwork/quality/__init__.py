"""Data quality checks: rule types, the check catalog, evaluation and the quality log."""
