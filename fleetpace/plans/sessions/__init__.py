"""Badge session analysis: driver identification, session conflicts and driving time."""
