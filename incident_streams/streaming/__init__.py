"""Structured Streaming forms of the jobs, with checkpoints and restart-safe sinks."""
