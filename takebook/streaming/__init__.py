"""Streaming jobs that update tables incrementally. They accept arbitrarily late data and resume after a restart."""
