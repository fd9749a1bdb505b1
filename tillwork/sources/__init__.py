"""Data sources and sinks: table definitions, extracts, versioned stores and synthetic data."""
