"""Operations on text corpora for language-model training: scoring, filtering, de-duplication,
decontamination, tokenisation, language identification, licence lookup, sharding and vector search.

Each module holds one operator as a function of DataFrames; ``jobs`` applies them to the tables
under a folder.
"""

import sys

from pyspark import cloudpickle

# The package's functions travel inside the tasks, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
