"""Structured Streaming jobs.  Progress lives in each query's checkpoint location, and every
sink is idempotent per micro-batch, so a restarted query neither loses nor repeats input."""
