"""Data quality checks for landed and stored prices."""
