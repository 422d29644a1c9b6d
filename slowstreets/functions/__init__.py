"""Column expressions: coordinate conversions and planar geometry."""
