"""Operators that turn a raw text corpus into training data for language models.

* Filtering and privacy: ``url_filter``, ``toxicity``, ``pii``.
* Deduplication: ``exact_dedup``, ``simhash``, ``substring_dedup``, ``embedding_dedup``.
* Tokenisation and packing: ``bpe``, ``packing``, ``shards``.

``queries`` applies each operator to the tables in a corpus directory. Nothing else in Martwright imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need only the third-party libraries installed, not Martwright itself.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
