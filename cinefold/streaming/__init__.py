"""Structured Streaming jobs that incrementally update warehouse tables.

Rows can arrive years late and must still be included, so no job drops data based on a watermark.
Instead, each micro-batch is reduced to mergeable rows and written under its batch label. The table
itself holds the state, and a batch replayed after a failure is detected and skipped.
"""
