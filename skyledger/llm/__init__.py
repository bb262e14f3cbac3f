"""Text corpus preprocessing for language model training: filtering, deduplication, scoring and tokenization.

Each operator reads only its documented input columns and returns only its own output columns, so extra input
columns never cause name collisions. Nothing else in skyledger imports this subpackage.
"""
