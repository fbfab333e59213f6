"""Preparing text corpora for language-model training: filtering, deduplication, scoring, packing.

Operators take a DataFrame with an integer `doc_id` and a `text`. Spark partitions and shuffles the
work; inside a task, texts are handled as numpy arrays, a few megabytes at a time.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only the third-party packages installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
