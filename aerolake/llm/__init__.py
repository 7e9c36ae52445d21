"""Operators that turn a web crawl into training data for language models.

Conventions shared by all operators:

* Only the required columns are read, so extra input columns never collide with internal ones.
* Rows with a null id are dropped. Null text is treated as an empty string.
* A word is a maximal sequence of bytes other than space, tab, line feed, vertical tab, form feed
  and carriage return. Case-insensitive matching applies to ASCII letters only.
* Intermediate tables are written to shared storage, so completed steps survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
