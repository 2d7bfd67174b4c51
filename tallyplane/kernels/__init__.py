"""NumPy and Arrow helpers that run inside tasks, one batch at a time.

This package is pickled by value and shipped with each task, so executors do not need it installed.
For that to work, its modules must not import project code from outside ``kernels``.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
