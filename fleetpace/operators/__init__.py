"""Reusable, skew-resistant DataFrame transformations. None sends a hot key's rows to one task."""
