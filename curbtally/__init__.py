"""Parking-ticket analytics on Spark: match tickets to street segments, aggregate counts and analyze trends."""

__version__ = "0.1.0"
