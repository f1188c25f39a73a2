"""Streaming jobs that ingest files as they land and resume from their checkpoints on restart."""
