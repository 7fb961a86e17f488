"""Jobs that reconstruct history from an export snapshot and its change feeds."""
