"""Table-level load plans: define what to load, then compare, load or diagnose it."""
