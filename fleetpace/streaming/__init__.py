"""Structured Streaming jobs that keep results current between weekly runs.

Each is a :class:`~fleetpace.streaming.job.StreamJob` that can run on any streaming sources. The
``stream_*`` functions replay stored tables through a job for backfills or testing.
"""
