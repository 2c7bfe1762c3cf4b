"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- nulls in other columns are treated as regular values, and every input row is processed, including duplicates;
- empty input produces an empty result with the usual schema;
- extra columns have no effect, regardless of their names. Reporting functions drop them, and functions that
  return documents pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
