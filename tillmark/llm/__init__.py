"""Text preprocessing for language model training: filtering, deduplication, mixing and sharding.

Every operator takes a DataFrame and returns the same rows with result columns appended.
Input columns pass through unless a result column of the same name overwrites them. Empty input
produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle the array helpers by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
