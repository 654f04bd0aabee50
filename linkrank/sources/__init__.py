"""Readers and writers for the delimited text formats of the ranking jobs.

All readers declare their schema (no inference, no header) and accept any
Hadoop path or glob; all writers replace their output folder.
"""

__all__ = [
]
