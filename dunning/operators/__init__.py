"""DataFrame operators: customer history, skew-safe scans, model prediction,
scoring, metrics, preprocessing, training and profiling."""
