"""Intermediate pipeline stages, exposed individually to trace a metric back to its source."""
