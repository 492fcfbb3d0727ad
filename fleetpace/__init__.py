"""Speeding reports and analyses for a vehicle fleet, built on PySpark."""

__version__ = "0.1.0"
