"""Job-market data engineering and offer matching on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few functions that run in tasks don't require the package to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
