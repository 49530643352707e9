"""Shop-floor productivity analytics on Spark: earned hours from a time log and a plan."""

__version__ = "0.1.0"
