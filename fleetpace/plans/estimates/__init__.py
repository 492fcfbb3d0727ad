"""Approximate analytics using bounded-size sketches and samples."""
