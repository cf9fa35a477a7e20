"""Structured Streaming jobs. Each one registers its queries with a `LiveJob`."""
