"""Monthly economic, labour-market and membership indicators on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers used in tasks by value, so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
