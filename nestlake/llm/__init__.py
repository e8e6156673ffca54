"""Operators that turn raw documents and web pages into training data for language models.

Documents have ``doc_id`` and ``text`` columns; pages have ``page_id``, ``url`` and ``html``. Unless documented
otherwise, null text is treated as empty, null and duplicate IDs are preserved, each duplicate row gets its own result,
empty input produces empty output, and other columns are ignored regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
