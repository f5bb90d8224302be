"""Load, validate and analyse a registry of electric vehicles with Apache Spark."""

__version__ = "0.1.0"
