"""Operators that turn a text corpus into training data for a language model. See README.md in this folder.

Documents are rows with ``doc_id`` and ``text``. Unless an operator documents otherwise:

- null text is treated as an empty string, and text is never truncated;
- a null ``doc_id`` sorts last;
- rows with the same id and text count as one document, and each row gets the same result;
- other columns are passed through, and an added column overwrites any existing column of the same name;
- empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
