"""Text preprocessing for LLM training: extraction, filtering, deduplication, formatting and packing.

The operators take and return DataFrames. Operators that add columns overwrite input columns with
the same names and preserve all others. `jobs` applies each operator to a directory of tables.
"""
