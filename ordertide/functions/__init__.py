"""Column expressions: money arithmetic, quality rules and text conformance.

Everything here builds ``Column`` objects from built-in Spark functions, so it
runs inside whole-stage code generation with no Python per row.
"""
