"""Structured Streaming jobs. Each takes a session and settings, and resumes from its checkpoints."""
