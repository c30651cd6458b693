"""Customer analytics: value scores, clinic transfers and identity resolution."""
