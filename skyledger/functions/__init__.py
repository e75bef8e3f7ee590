"""Column expressions used by the warehouse jobs.

Every function here returns a Spark ``Column`` built only from built-in
expressions, so it stays inside whole-stage code generation.
"""
