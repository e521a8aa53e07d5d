"""Prepare a text corpus for training a language model: archive, filter, deduplicate, mix, shard.

Operators take a DataFrame of documents with an integer `doc_id` and a `text`, or of pages with a
`page_id`, a `url` and its `html`. Unless an operator documents otherwise:

- It reads only its documented columns. Other columns are ignored, regardless of their names.
- Null text is treated as empty. Text is never truncated.
- Every input row produces one output row, including duplicates and rows with a null id.
- Empty input produces an empty result with the same output schema.

Intermediate results are written to `spark.checkpoint.dir`, so jobs tolerate executor loss. Nothing
else in `gridtriage` depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
