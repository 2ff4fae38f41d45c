"""Corpus preparation for language model training: filtering, deduplication, redaction, counting and packing.

Nothing else in the library depends on this package. `jobs` applies each operator to the tables in a data directory.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
