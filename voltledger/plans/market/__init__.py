"""Fleet composition: models, prices, ranges and utilities by area."""
