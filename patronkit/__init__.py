"""Customer analytics on Spark: bank reporting, message sentiment and retail studies."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the NumPy helpers used in tasks are serialised with the job and executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
