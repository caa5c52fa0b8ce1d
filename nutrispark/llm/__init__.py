"""Operators for preparing language-model training text: cleaning, deduplication, mixing and encoding.

Every operator takes and returns DataFrames and leaves partitioning, shuffles and spilling to
Spark. Modules whose work has no SQL form run vectorized Python inside Spark tasks.
"""
