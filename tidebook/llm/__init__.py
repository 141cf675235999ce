"""Operators that prepare a text corpus for training language models.

Nothing else in the library depends on this package. Its functions are pickled by value and sent
with each task, so executors need numpy, pyarrow and the other third-party libraries, but not
tidebook itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
