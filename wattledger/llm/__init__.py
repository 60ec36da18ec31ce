"""Operators that turn crawled pages and documents into training text for language models.

Nothing else in the library imports this subpackage, so it can be left out of an installation.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship this code with each task, so executors only need numpy and pyarrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
