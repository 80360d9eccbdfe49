"""Structured Streaming jobs that incrementally update warehouse tables as files land.

Corrections can arrive months late, so no watermarks are used. Results are independent of arrival
order and micro-batch boundaries, and replaying a batch is idempotent.
"""
