"""Text corpus preprocessing for language model training.

Nothing else in the library depends on this package. Its operators read `doc_id` and `text` unless
documented otherwise. Operators that add columns overwrite existing columns of the same name and
preserve all rows and other columns.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
