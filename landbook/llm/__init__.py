"""Jobs that turn a corpus of documents into training data for language models."""

import sys

from pyspark import cloudpickle

# Column functions written in Python travel to the executors with their code,
# so these need numpy and pyarrow but no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
