"""Preparing text for language-model training: deduplication, language identification,
decontamination, tokenizing, packing, web archives and chat formatting."""

import sys

from pyspark import cloudpickle

# Workers get this subpackage's functions with the jobs, so it need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
