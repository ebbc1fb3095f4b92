"""Operators that turn a large text corpus into training data for language models.

Each operator documents its input columns and is unaffected by any extra columns.
"""

import sys

from pyspark import cloudpickle

from sectorlink.sources import task_files

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(task_files)
