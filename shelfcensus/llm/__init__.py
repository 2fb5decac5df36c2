"""Text corpus preparation for language model training. Nothing else in the library depends on this package.

* ``toxicity``, ``line_frequency``, ``url_filter``: document and page filtering.
* ``line_runs``, ``parity_join``, ``decontamination``: duplicate passages, near-duplicates and benchmark contamination.
* ``personal_data``: PII redaction.
* ``reply_trees``, ``chunk_encoding``, ``token_store``: chat transcripts, tokenization and token storage.
* ``kernels``: array and string routines that these modules run inside tasks, on batches of bounded size.
* ``queries``: each operator applied to the tables in a data directory.

Keys can be heavily skewed: one line, host or duplicate group may hold a third of all rows. Group statistics
therefore use aggregations, which combine map-side before the shuffle, and are materialised before being
joined back. Both join sides are then plain scans, whose skewed partitions adaptive query execution can split.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
