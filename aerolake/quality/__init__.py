"""Data quality checks for feed issues and records dropped between layers."""
