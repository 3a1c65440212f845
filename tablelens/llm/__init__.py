"""Prepare text corpora for language-model training.

``line_dedup``       drop lines repeated across many documents
``near_dedup``       cluster near-duplicate documents by word shingles
``language_id``      identify each text's language using compression
``quality_rules``    learn interpretable rules that filter low-quality text
``secret_scan``      find and redact credentials
``license_scan``     detect licence notices
``fingerprints``     Merkle trees that test equality and locate edits
``token_counts``     count tokens
``sentence_pieces``  encode with source spans, and decode
``packing``          pack documents into fixed-length sequences
``queries``          run each of these as a report over a folder of tables

Per-text operations are column-to-column functions, so they do not affect other columns.
Cross-document operations take a DataFrame with an integer ``doc_id`` and a string ``text``.
This package is pickled by value and shipped with tasks, so executors need only its dependencies.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
