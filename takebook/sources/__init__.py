"""Data sources and sinks: tables, run folder trees and scratch storage."""
