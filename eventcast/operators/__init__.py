"""DataFrame operators: roll-up, history windows, splits, baselines, metrics,
feature preparation and models."""
