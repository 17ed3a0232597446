"""Demand forecasts and stockout predictions."""
