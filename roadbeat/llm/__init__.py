"""Prepare a text corpus for language model training: filtering, deduplication, scoring and tokenisation.

Document operators take a DataFrame with an integer `doc_id` and a `text` column, and add their result columns.
Other columns pass through unchanged, unless they share a name with a result column and are overwritten.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
