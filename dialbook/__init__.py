"""Spark jobs that load and maintain the contact data of an outbound call centre."""

import sys

from pyspark import cloudpickle

# Pickle by value so that the Python helpers used in tasks are serialized with them and executors
# do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
