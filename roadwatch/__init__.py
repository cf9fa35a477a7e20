"""Speed enforcement, accident detection and traffic analytics over highway position reports."""

import sys

from pyspark import cloudpickle

# Pickle by value so the few Python functions that run on executors are serialized with their
# tasks, and executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
