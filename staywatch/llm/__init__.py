"""Text corpus preparation for LLM training: counting, filtering, deduplication, mixing and formatting.

Each operator has its own module, and ``jobs`` applies them to a directory of tables. Row-level
operators return their input with the result columns added. Result columns replace input columns
of the same name, and all other columns pass through unchanged.
"""
