"""Structured Streaming jobs with checkpointed state and an exactly-once upsert sink."""
