"""Streaming jobs that process a feed incrementally as its files arrive.

Each run processes the available files and stops; the next run on the same store resumes from the
checkpoint. No job uses a watermark, since late rows must not be dropped. Instead, state updates are
order-independent, so the result doesn't depend on how the feed is split into micro-batches.
"""
