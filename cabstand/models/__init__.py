"""Models trained on trips. Each is fitted on aggregates, so training scans the trips only once."""
