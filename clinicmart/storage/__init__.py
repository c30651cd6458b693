"""Storage layer: per-run scratch space and tables that persist across runs."""
