"""Structured Streaming loads and continuously maintained reports.

Landed files reach a stream as rows, one per line (``lines``), beside the landing log.
"""
