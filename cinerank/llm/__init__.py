"""Preparing text corpora for language-model training.

Operators on a table of documents (``doc_id, text, lang, source, n_chars``):
token counts, sequence packing, language-model scores, near-duplicate groups,
removal of repeated passages, benchmark decontamination, quality rules,
toxicity and quality scores, and derived web-archive records.  Each operator
takes and returns DataFrames; ``jobs`` runs them over a data folder.

Code that runs inside Python workers is shipped with the task, so executors
need the third-party libraries but no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
