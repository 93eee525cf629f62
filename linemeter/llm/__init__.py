"""Text preprocessing for LLM training: cleaning, deduplication, tokenization and packing.

Each operator is a module of DataFrame transformations. Operators read only the specified columns,
so other columns may have any name. They process text without truncation, treat null text as empty,
and decode invalid UTF-8 bytes as U+FFFD.

Intermediate tables are written under ``spark.checkpoint.dir``, so they survive executor loss.
"""
