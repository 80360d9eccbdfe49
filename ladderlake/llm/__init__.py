"""Text preprocessing for language-model training: filtering, deduplication, tokenization and packing.

Nothing else in the library depends on this package. Operators that add columns overwrite existing
columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so it doesn't need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
