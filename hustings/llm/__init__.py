"""Text corpus preprocessing for language model training.

The operators take a DataFrame of documents with a ``text`` column. Those that compare documents
also need an integer ``doc_id``. Unless documented otherwise, all operators follow these rules:

- Null text is treated as an empty string, and text is never truncated.
- Every input row produces one output row, including duplicates and rows with a null id.
- Other columns pass through. A column with the same name as an output column is overwritten.
- Empty input produces an empty DataFrame with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
