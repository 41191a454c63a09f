"""Data quality checks that reconcile each layer with the previous one and detect changes in the feed."""
