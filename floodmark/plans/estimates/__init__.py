"""Estimates from sketches and samples whose size is independent of key cardinality."""
