"""Text corpus preparation for LLM training: deduplication, filtering, search, data mixing and tokenization.

Operators select only the columns they need, so extra input columns never cause name collisions. Row-wise operators
(language detection, tokenization) return every row. Cross-row operators require an id: they drop rows with a
null id and deduplicate the rest by id (see `corpus.deduplicate_by_id`).
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
