"""Operators that prepare a text corpus for training language models.

Nothing else in duesbook imports this package. ``jobs`` applies each operator to a whole table.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
