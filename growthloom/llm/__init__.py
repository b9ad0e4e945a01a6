"""Text preprocessing for language-model training: filtering, deduplication, search, tokenization and packing.

Text column functions return a ``Column`` and work on any DataFrame. Corpus-level operators take a
DataFrame and the names of its id and text columns. Throughout the package, null text is treated as empty
and invalid UTF-8 bytes are treated as U+FFFD.
"""

from pyspark import cloudpickle

import growthloom

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(growthloom)
