"""Column-level building blocks: rounding, text cleaning and classification."""
