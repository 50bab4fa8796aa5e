"""Operators that prepare text for training language models. The rest of the library doesn't depend on them.

Row-wise operators return their input rows with additional columns. They preserve duplicate rows
and null ids, and replace any input column that has the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with tasks and doesn't have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
