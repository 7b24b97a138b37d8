"""Shared pieces of the streaming jobs."""

from __future__ import annotations


def batch_version(batch_id: int) -> str:
    """Version name of a micro-batch; names sort like the batch ids."""
    return f"{batch_id:020d}"


def run_to_end(writer, checkpoint: str):
    """Start a stream that processes all available input, and wait for it."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
