"""Analytics and text-data jobs on Spark."""

import sys

from pyspark import cloudpickle

# Functions that run inside Spark tasks travel with the task itself, so executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
