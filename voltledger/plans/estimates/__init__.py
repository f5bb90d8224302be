"""Approximate statistics from sketches and samples, with stated error bounds."""
