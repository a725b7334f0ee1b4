"""Structured Streaming jobs that incrementally update stored tables as events arrive.

None of them uses a watermark. Corrections are applied however late they arrive, so each job
converges to the same rows as its batch counterpart, regardless of batching, order or restarts.
"""
