"""Models fitted on the store: fraud classifiers, segments, anomaly scores and forecasts."""
