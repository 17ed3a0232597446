"""PySpark jobs for an inventory data warehouse: batch layers, streaming, reports and maintenance."""
