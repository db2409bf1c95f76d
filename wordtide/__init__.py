"""Word analytics over streams and tables of short posts, built on Spark.

The few Python functions that run inside Spark tasks (vectorized UDFs and
``mapInPandas`` steps) live in this package.  It is registered with PySpark's
cloudpickle so they are shipped to the executors by value, and the package does
not have to be installed on every worker.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
