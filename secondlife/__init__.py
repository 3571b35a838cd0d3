"""Resale analytics for a second-hand phone chain, as Spark DataFrame and MLlib jobs.

Every operator takes and returns DataFrames over whole tables: stores, products,
inventory units, sale lines, accessory stock and request batches.  ``plans`` holds
the end-to-end jobs (one function per report or batch job, taking a session and the
folder that holds the tables); ``operators`` and ``functions`` hold the reusable
relational pieces; ``models`` the MLlib training and scoring; ``streaming`` the
Structured Streaming variants; ``sources`` the readers and writers.
"""

DEFAULT_AS_OF = "2026-12-31"
