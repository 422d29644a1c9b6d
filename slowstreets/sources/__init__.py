"""Readers and writers: raw map elements, stored layers, published tables, GeoJSON."""
