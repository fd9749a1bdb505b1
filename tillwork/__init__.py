"""Revenue reports, maintenance jobs and data-quality checks for a shop's data, on PySpark."""
