"""Streaming jobs that process incoming chains, entries and uploads, and resume from checkpoints."""
