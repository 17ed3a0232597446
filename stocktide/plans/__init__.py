"""Resumable pipelines that run several jobs in sequence."""
