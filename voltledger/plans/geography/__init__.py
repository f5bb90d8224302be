"""Geospatial analyses: density grids, distances to ZIP code centres and facility location."""
