"""Structured Streaming jobs. Each has ``start(run)`` to launch it and ``result()`` to read it.

Every job resumes from its checkpoint, and its final output is independent of micro-batch
boundaries, restarts and batch replays.
"""
