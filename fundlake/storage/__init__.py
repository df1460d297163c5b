"""Storage for published tables and per-run scratch data."""
