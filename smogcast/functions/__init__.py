"""Column expressions: parsing, time arithmetic and labels.

Everything here returns a ``Column`` built from Spark's own functions, so
it runs inside whole-stage code generation with no Python in the loop.
"""
