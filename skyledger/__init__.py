"""skyledger: a layered flight, weather and airport warehouse on Spark.

Raw landing data (flight lines, weather file lines, the airport directory)
is validated and loaded into a raw layer, cleaned into staging, and published
as an airport dimension, a type-2 weather history and completed- and
cancelled-flight facts, with marts and data-quality reports on top.  Every
job is a Spark DataFrame plan made of built-in expressions.
"""

__version__ = "0.1.0"
