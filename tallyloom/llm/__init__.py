"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Unless documented otherwise, null text is treated as an
empty string, empty input gives empty output, and a column added by an operator overwrites any input column
of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value, so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
