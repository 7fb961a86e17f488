"""Jobs that load source records into the raw tables."""
