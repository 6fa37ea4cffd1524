"""Applying a text-to-text model to a column in parallel.

The model is built once per task by a caller-supplied factory that receives the
inference config, then called on Arrow batches of text through an iterator
Pandas UDF, so loading cost is paid per task rather than per row and rows cross
the JVM boundary in columnar batches.

This module is shipped to executors by value, so they need no installed copy of
the library; a caller's own factory must be importable on the executors or be
registered the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A loaded model: takes a list of texts, returns one result mapping per text.
TextModel = Callable[[Sequence[str]], Sequence[Mapping[str, Any]]]
ModelFactory = Callable[[Mapping[str, Any]], TextModel]


def text_model_udf(factory: ModelFactory, config: Mapping[str, Any], field: str) -> Callable[[Column], Column]:
    """A column function that applies ``factory(config)`` to every non-NULL text and
    returns the ``field`` of each result; NULL text gives NULL."""
    config = dict(config)

    @pandas_udf("string")
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = factory(config)  # once per task
        for texts in batches:
            present = texts.notna()
            out = pd.Series([None] * len(texts), index=texts.index, dtype=object)
            if present.any():
                results = model(list(texts[present]))
                out[present] = [r[field] for r in results]
            yield out

    return apply


class LeadWordsSummarizer:
    """Extractive lead summary: the first ``max_length`` whitespace-separated words of
    a document, joined by single spaces. Deterministic, so ``do_sample`` has no
    effect; ``truncation`` is accepted because the model never reads past the lead."""

    def __init__(self, config: Mapping[str, Any]):
        self.max_length = int(config.get("max_length", 60))
        self.min_length = int(config.get("min_length", 0))
        self.truncation = bool(config.get("truncation", True))
        self.do_sample = bool(config.get("do_sample", False))

    def __call__(self, texts: Sequence[str]) -> list[dict[str, str]]:
        return [{"summary_text": " ".join(t.split()[: self.max_length])} for t in texts]


def lead_words_model(config: Mapping[str, Any]) -> TextModel:
    return LeadWordsSummarizer(config)
