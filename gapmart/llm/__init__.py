"""Operators that prepare text for training language models.

Each operator takes and returns DataFrames. `queries` applies them to the tables in a data
directory. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
