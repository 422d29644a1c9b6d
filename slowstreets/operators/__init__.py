"""Table-level operators: selection, edge explosion, grid joins, intervals, regions."""
