"""Incident reports over a warehouse's catalog and statement logs."""
