"""License notice detection, for filtering a corpus by its terms of use."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column

from tablelens.llm.batches import map_texts
from tablelens.llm.license_notices import standard_templates
from tablelens.llm.license_templates import Template, split_words

_NOTICE_SCHEMA = "template int, label string, start bigint, end bigint, score double"
_NOTICE_ARROW_FIELDS = {
    "template": pa.int32(),
    "label": pa.string(),
    "start": pa.int64(),
    "end": pa.int64(),
    "score": pa.float64(),
}


def scan_licenses(
    text: Column | str, templates: Sequence[Template] | None = None
) -> Column:
    """Scan the full text and return a struct of ``n_words`` and the license ``notices`` found.

    Each notice has its ``template`` index in ``templates`` (the standard templates by default), its
    ``label``, and zero-based ``start`` and exclusive ``end`` word offsets. Its ``score`` is the
    fraction of those words matched literally rather than by a wildcard. Notices may overlap, but
    only the longest is returned for each template and start. Null or empty texts have no notices.
    """
    scan = partial(
        _scan_batch, standard_templates() if templates is None else templates
    )
    return map_texts(
        text, lambda: scan, f"n_words bigint, notices array<struct<{_NOTICE_SCHEMA}>>"
    )


def _scan_batch(templates: Sequence[Template], texts: pa.Array) -> pa.Array:
    mandatory_words = set().union(*(template.mandatory for template in templates))
    results = []
    for text in texts.cast(pa.large_binary()).to_pylist():
        words = split_words(text)
        found_words = mandatory_words.intersection(words)
        notices = []
        for template_index, template in enumerate(templates):
            if template.mandatory <= found_words:
                longest_by_start = {
                    match.start: match for match in template.matches(words)
                }
                notices += [
                    (
                        template_index,
                        template.label,
                        start,
                        end,
                        n_literal / (end - start),
                    )
                    for start, end, n_literal in longest_by_start.values()
                ]
        results.append((len(words), notices))
    notices_type = pa.list_(pa.struct(_NOTICE_ARROW_FIELDS))
    return pa.array(
        results, pa.struct({"n_words": pa.int64(), "notices": notices_type})
    )
