"""Customer recurrence models. Spark aggregates transactions into each model's training data."""
