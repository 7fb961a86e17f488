"""Read-only data quality jobs for sources, raw tables and marts."""
