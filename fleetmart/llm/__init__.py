"""Text corpus preprocessing for language-model training. The warehouse doesn't depend on this package."""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
