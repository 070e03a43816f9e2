"""Training, scoring and holdout evaluation of models built on event data."""
