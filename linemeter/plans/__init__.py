"""Analyses that transform DataFrames of raw messages and tables into result DataFrames.

Unless documented otherwise: resent messages are not deduplicated, per-customer reports exclude
messages with a null key, charge reports use only finite charges, and periods are in UTC.
"""
