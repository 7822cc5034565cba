"""Spark jobs that ingest, archive, analyse and chart coin-market snapshots.

The package is layered. Each layer depends only on `schemas`, `settings` and the layers above it:

- `functions`: column expressions.
- `sources`: readers and writers for tables, archives, topics and scratch data.
- `operators`: DataFrame transformations.
- `streaming` and `jobs`: runnable jobs with caller-specified inputs and outputs.
- `plans`: predefined queries over a directory of the standard tables.

The optional `llm` package builds on these to prepare text corpora, and none of them depends on it.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Arrow helpers by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
