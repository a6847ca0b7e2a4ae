"""Spark jobs for keyword semantics, gridded weather, event collection and offer feeds.

Every job is a function from DataFrames (or a folder of tables) to DataFrames, so that it
can run as a batch job, inside a ``foreachBatch`` of a stream, or as part of a larger plan.
"""

__version__ = "0.1.0"
