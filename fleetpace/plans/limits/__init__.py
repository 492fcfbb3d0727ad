"""Speed limit analysis: applied limits, misapplied limits and what-if scenarios."""
