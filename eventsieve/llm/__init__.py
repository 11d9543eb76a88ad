"""Text preparation for language-model training: extraction, filtering, deduplication, mixing and output.

Operators take a DataFrame of documents with the columns ``doc_id`` (an integer) and ``text``, and follow
these conventions:

- Every row is a document. IDs may be null or non-unique, and a repeated row is treated like any other duplicate.
- Null text is treated as an empty string.
- Extra columns never affect the result. A column added by an operator overwrites any column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle by value so that this package's task functions run on executors that do not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
