"""Place-review analytics and media monitoring on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the helpers used in Python tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
