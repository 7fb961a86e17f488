"""Storage layer: Parquet tables with atomic commits, the warehouse and scratch space."""
