"""Violation analysis by site, road, accounting unit and time of week."""
