"""Prepare text corpora for LLM training: extraction, cleaning, weighting and tokenization.

Documents are rows with an integer `doc_id` and a `text`. Unless an operator documents otherwise:

- null text is treated as empty, and text is never truncated, regardless of length;
- empty input produces empty output;
- other columns are ignored or passed through, and any named like an output column is overwritten;
- intermediate tables are written to `spark.checkpoint.dir`, so losing an executor only requires
  recomputing its current step.

Nothing else in barlake imports this package.
"""

import sys

from pyspark.cloudpickle import register_pickle_by_value

# Pickle this package by value so that executors do not need barlake installed.
register_pickle_by_value(sys.modules[__name__])
