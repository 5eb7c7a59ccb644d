"""Streaming jobs that incrementally update stored tables.

Corrections to financial data arrive months late, so no job sets a watermark or drops late rows.
State is one small row per key, and the final tables do not depend on arrival order, micro-batch
boundaries or restarts.
"""
