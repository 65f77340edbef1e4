"""Chat-log analytics, book-rating models and numeric statistics on PySpark."""

import sys

from pyspark import cloudpickle

# Pickle executor-side Python functions by value, so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
