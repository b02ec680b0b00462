"""Data quality checks for pending batches and stored tables."""
