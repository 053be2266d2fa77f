"""Preparation of training text: de-duplication, filtering, decontamination, mixing and formatting of documents.

Documents come as rows of an integer `doc_id` and a `text`, with any other
columns beside them. Throughout the package a null text counts as an empty
one, and rows without an id count as one document whose id is larger than all
others.
"""

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
