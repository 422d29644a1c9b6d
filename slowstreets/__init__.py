"""Distributed street-map analysis on Spark: find road stretches eligible for a 30 km/h limit.

The package turns raw map elements into point, line and polygon layers, matches roads to
nearby protected places (schools, care homes, playgrounds, zebra crossings, homes), grows
those matches into continuous zones and reports each eligible stretch with its reason.
Every step is a DataFrame job over whole layers; geometry lives in plain struct and array
columns and is measured with built-in Spark expressions.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
