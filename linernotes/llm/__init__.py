"""Prepare text for training language models: filter, deduplicate, decontaminate, tokenize, pack and shard it.

Every operator takes a DataFrame with `doc_id` (bigint) and `text` (string) columns and reads each text in full.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that the library does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
