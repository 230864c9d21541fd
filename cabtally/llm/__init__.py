"""Text corpus preparation for language models: extraction, filtering, deduplication, tokenization and search.

All operators process texts of any length without truncation and return no rows for empty input.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
