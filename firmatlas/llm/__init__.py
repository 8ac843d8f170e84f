"""Text corpus preprocessing for language model training.

Every operator takes DataFrames and returns a DataFrame. ``queries`` runs each on a directory of tables.
Rows with a null id cannot be referenced in a result, so all operators drop them.

The package's NumPy code is pickled by value with each task, so it need not be installed on executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
