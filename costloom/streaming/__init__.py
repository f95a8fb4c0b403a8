"""Structured Streaming jobs that incrementally update a stored table as input files arrive.

Rows may be duplicated, days late or out of order, and all must be processed, so there is no watermark. Merging a
micro-batch is idempotent: replaying input after a restart does not change the result.
"""
