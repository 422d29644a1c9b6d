"""End-to-end analyses and named jobs over a data folder."""
