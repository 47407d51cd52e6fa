"""Inventory, usage and file processing jobs for the store of source videos and portraits."""
