"""Text corpus preparation for language model training: extraction, filtering, deduplication, mixing and encoding.

Operators take a DataFrame with ``doc_id`` and ``text``. Other columns may have any name, but are
overwritten by output columns of the same name. See ``rows`` for how documents are identified.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
