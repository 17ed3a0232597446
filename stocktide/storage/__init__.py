"""Atomic Parquet writes on any file system that supports atomic folder renames."""
