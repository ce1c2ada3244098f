"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator over a DataFrame of documents or pages; ``jobs`` applies
them to a folder of tables.  Python code that runs in tasks is shipped to the executors by
value, so they need the libraries it uses but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
