"""Statistical models, fitted with NumPy on bounded-size aggregates computed in Spark."""
