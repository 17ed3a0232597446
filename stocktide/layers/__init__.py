"""Batch layers: bronze (raw), silver (cleaned), star schema and gold (business metrics)."""
