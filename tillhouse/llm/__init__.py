"""Corpus preprocessing for LLM training: filtering, deduplication, mixing and tokenization.

Every operator processes whole documents, of any length that fits in a task's memory, and returns
empty output for empty input. Extra columns are passed through or ignored regardless of their names;
an output column overwrites an input column of the same name. Each function documents how it
handles nulls, ties and duplicate rows.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task, so executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
