"""Text corpus preprocessing for language model training.

Every operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column.
Unless documented otherwise:

- Null text is treated as an empty string. Text is never truncated.
- Each input row gets its own result, including duplicate rows and rows with a null id.
- Empty input returns an empty result with the usual schema.
- Other columns pass through, but are overwritten by output columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
