"""Validation and planning of queued requests before any media is encoded or credits are spent."""
