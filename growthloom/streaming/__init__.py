"""Structured Streaming versions of the analyses.

Each ``start`` function takes a streaming DataFrame and an output directory, which also holds its checkpoint.
When restarted with the same directory, a query resumes without losing or duplicating rows. By default it
processes the available data and stops; with ``every`` it keeps running at that trigger interval.
"""
