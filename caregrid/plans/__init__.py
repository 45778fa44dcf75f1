"""Build plans: multi-stage jobs that persist and publish results."""
