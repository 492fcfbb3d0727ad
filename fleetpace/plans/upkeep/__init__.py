"""Table maintenance: data quality checks, loads, corrections and history."""
