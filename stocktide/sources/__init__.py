"""Readers for input tables, landing files and message topics."""
