"""NumPy kernels that run inside Spark tasks, always on blocks of bounded size."""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
