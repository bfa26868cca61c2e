"""Operators that turn a raw text corpus into training data for language models.

A documents table has an integer ``doc_id`` that identifies its ``text``; other columns may have any name.
A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.

==================== ==========================================================================================
``language``         String-kernel language identification.
``quality``          Quality scoring by nearest-neighbour voting in a latent semantic space.
``line_dedup``       Near-duplicate line removal using an exact set-similarity join.
``jaccard_join``     Near-duplicate document clustering: MinHash, Bayesian pruning and exact verification.
``simhash``          SimHash fingerprinting and similarity search within a Hamming radius.
``decontamination``  Detection of passages that overlap with a benchmark, using winnowing.
``licenses``         Licence notice detection using a positional index of each notice's rarest words.
``url_filter``       URL allow and block rules, with a logistic regression fallback for unmatched URLs.
``warc``             Web archive (WARC) writing with payload deduplication.
``warc_rewrite``     Deduplication of existing web archives.
``packing``          Token sequence batching, with length buckets that minimize padding.
``queries``          Predefined queries over a directory of Parquet tables.
``cli``              Command-line jobs for each operator, run with ``python -m meterlake.llm``.
==================== ==========================================================================================
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
