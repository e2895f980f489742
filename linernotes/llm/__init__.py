"""Prepare a text corpus for training language models: filter, deduplicate, scan, tokenize, pack.

Operators take DataFrames; :mod:`linernotes.llm.queries` applies them to a folder of tables. A
*document* is a row with ``doc_id`` (bigint) and ``text``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
