"""Readers and writers: input tables, JSON exports, snapshots and scratch space."""
