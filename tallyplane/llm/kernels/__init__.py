"""NumPy kernels that the text operators run on one slice of rows inside a task.

They are pickled by value with each task, so they import only from the two ``kernels`` packages.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
