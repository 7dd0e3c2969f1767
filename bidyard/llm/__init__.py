"""Text corpus preparation for language model training: filtering, deduplication, scanning and output formats.

The operators take DataFrames of documents with an integer `doc_id` and a `text` column. Nothing else in
the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
