"""Detect and redact personally identifiable information (PII) using anchor expansion.

A single Aho-Corasick pass finds all anchors in a text: at signs, plus signs, digits, URL schemes and
keywords such as "account". The parsers in ``kernels.pii_parsers`` expand only those matches and
validate the results. Each text is processed independently, so no shuffle is needed.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, when

from daybook.llm.batches import map_text_column
from daybook.llm.kernels.pii_parsers import find_spans

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"
_ARROW_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, an array of (``kind``, ``start``, ``end``).

    Offsets are in code points and ``end`` is exclusive. Spans of different kinds may overlap.
    Null or empty texts have no spans; duplicate rows and null ids are preserved.
    """
    return docs.select(
        "doc_id", map_text_column(docs, _find_spans_batch, _SPANS_TYPE).alias("spans")
    )


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as [EMAIL], keeping all rows and columns.

    Overlapping spans are merged and use the first span's tag. Null texts stay null.
    """
    redacted = map_text_column(docs, _redact_batch, "string")
    return docs.withColumn("text", when(isnotnull("text"), redacted))


def _find_spans_batch(texts: pa.Array) -> pa.Array:
    return pa.array([find_spans(text) for text in texts.to_pylist()], _ARROW_SPANS_TYPE)


def _redact_batch(texts: pa.Array) -> pa.Array:
    return pa.array([_redact(text) for text in texts.to_pylist()], pa.string())


def _redact(text: str) -> str:
    parts, cursor = [], 0
    for span in sorted(find_spans(text), key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])
