"""Preparing text and vector tables for training language models.

Tasks get this package's functions with the job, so executors need no copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
