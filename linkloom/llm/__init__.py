"""Prepare crawled text for language-model training.

Every operator takes a table of documents with an integer `doc_id` and a `text`, and returns the
same rows with additional columns. Unless an operator documents otherwise:

- null text is treated as empty, and long text is never truncated;
- each input row produces one output row, even with duplicate rows, duplicate ids or null ids;
- other columns pass through, except that a result column replaces one of the same name;
- empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
