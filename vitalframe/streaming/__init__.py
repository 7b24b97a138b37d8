"""Structured Streaming jobs.

Every job writes through ``foreachBatch`` into versioned tables named by the
micro-batch id, so a batch replayed after a failure rewrites the same version
and the checkpoint guarantees each input file is processed once.
"""
