"""Models trained with Spark ML. Each returns its predictions and evaluation metrics."""
