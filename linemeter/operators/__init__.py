"""Reusable DataFrame transformations used to build reports and jobs."""
