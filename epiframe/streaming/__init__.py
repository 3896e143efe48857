"""Structured Streaming jobs over arriving observations and landed files, restartable from checkpoints."""
