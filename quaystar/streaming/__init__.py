"""Structured Streaming versions of the loads: checkpointed, restartable, idempotent."""

__all__ = [
]
