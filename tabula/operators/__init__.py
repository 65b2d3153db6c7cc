"""DataFrame-to-DataFrame operators: cleaning, splitting, profiling, encoding, metrics, models."""
