"""Structured Streaming jobs: staged rows arrive as file streams and are processed
per micro-batch with checkpointed offsets and state."""
