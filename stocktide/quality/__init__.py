"""Data quality checks on landing files, the batch layers and restored tables."""
