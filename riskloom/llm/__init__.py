"""Operators that prepare text corpora for training language models."""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry the code of this package with them, so it has to be
# installed on the driver only.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
