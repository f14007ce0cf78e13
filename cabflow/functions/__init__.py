"""Column-level building blocks: strict text parsing, route labels, clocks."""
