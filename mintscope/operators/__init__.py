"""Operators Spark has no single built-in for: surrogate keys, insert-if-absent
loads, constraint checks, distributed ranking, connected components and
rollup refresh."""
