"""Driver analytics: violation trends, identity resolution and reporting lines."""
