"""Text corpus preprocessing for language model training.

Documents are rows with an integer `doc_id` and a `text`. The rest of the library does not depend
on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
