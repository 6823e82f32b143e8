"""Text corpus preprocessing for language-model training.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators that
report on documents read only the columns they specify. Operators that return the documents
themselves pass all other columns through, overwriting any that share a name with an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
