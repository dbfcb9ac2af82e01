"""Feature preparation, models and metrics."""
