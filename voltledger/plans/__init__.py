"""Batch jobs grouped by subject area. Each ``queries`` module runs its jobs on a data directory."""
