"""Structured Streaming versions of the trip cleaning, audit, volume and labelling jobs."""
