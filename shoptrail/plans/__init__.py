"""Idempotent batch jobs that combine operators and publish their results."""
