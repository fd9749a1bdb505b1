"""Operators that prepare a text corpus for LLM training. The rest of the library does not depend on them."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
