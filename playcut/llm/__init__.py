"""Operators that turn crawled pages and documents into training text.

Each operator reads only its documented columns, so extra columns can have any name. Operators that filter or
rewrite documents pass extra columns through unchanged. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle by value to ship the code with each task, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
