"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own interface: it takes DataFrames and returns
DataFrames with real outputs (texts, spans, pairs).  ``jobs`` holds the ready-made jobs
over a folder of tables.  Operators read only the columns they name, so other columns of
an input may have any name and type.
"""

import sys

from pyspark import cloudpickle

# Functions of this package travel to Python workers by value: executors need no install.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
