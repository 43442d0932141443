"""Text corpus preprocessing for language model training.

Operators read only their documented columns and ignore all others, regardless of name. Operators
that filter or rewrite documents preserve every input column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it ships with tasks and executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
