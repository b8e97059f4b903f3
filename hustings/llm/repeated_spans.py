"""Passage-level deduplication based on repeated spans of consecutive sentences."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from hustings.functions.columns import unique_column_name
from hustings.llm.batches import SLICE_BYTES, slice_by_bytes
from hustings.llm.documents import (
    DOCUMENT_KEY,
    select_key_and_text,
    sanitised_text,
    join_annotation,
)
from hustings.llm.sentence_spans import SpanConfig, extract_spans
from hustings.llm.spans import merge_spans, replace_spans
from hustings.scratch import materialize

_SPAN_SCHEMA = (
    "doc_id long, text_hash long, start int, end int, high long, low int, seen boolean"
)
# A 96-bit hash makes collisions unlikely even across a trillion spans.
_SPAN_HASH_DTYPE = np.dtype(
    {"names": ["high", "low"], "formats": ["<i8", "<i4"], "itemsize": 16}
)
_COMBINED_BYTES = 8 << 20


def remove_repeated_spans(
    docs: DataFrame, config: SpanConfig = SpanConfig()
) -> DataFrame:
    """Remove from ``text`` every sentence in a span that duplicates an earlier span.

    Only whole sentences are removed, unless ``config`` sets ``passage_words``. In that case no
    verbatim duplicate with more words is left intact, regardless of sentence boundaries.

    Adds ``removed``, the ``start`` and ``end`` of each removed span in code points of the original
    text. Span comparison ignores whitespace differences. "Earlier" means earlier in the same text,
    or in a document with a smaller id. Null ids sort last, and ties are broken by text hash. Rows
    with the same id and text count as one document and get the same result. Null texts and texts
    too short for a span are unchanged. Otherwise the package's rules for edge-case rows apply.
    """
    spans_col = unique_column_name("cuts", docs)
    annotated_df = join_annotation(
        docs,
        materialize(_find_duplicate_spans(select_key_and_text(docs), config), "cuts"),
        spans_col,
    )
    deletions = transform(
        spans_col, lambda span: span.withField("replacement", lit(""))
    )
    deduped_text = when(
        isnotnull(spans_col), replace_spans(sanitised_text(), deletions)
    )
    return annotated_df.withColumns(
        {
            "text": coalesce(deduped_text, "text"),
            "removed": coalesce(spans_col, array()),
        }
    ).drop(spans_col)


def _find_duplicate_spans(texts: DataFrame, config: SpanConfig) -> DataFrame:
    """Find all spans after the first occurrence of each hash, and merge them per document.

    A window replaces a self-join, so hashes are shuffled once and texts never are. A span already
    seen in its own batch is a known duplicate, so its partition key is salted by document. This
    limits skew: however common a passage is, only one span per batch goes to its unsalted key.
    """

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], _COMBINED_BYTES):
                yield _hash_spans(batch[chunk], config)

    salt = when(col("seen"), F.hash(*DOCUMENT_KEY))
    span_window = Window.partitionBy("high", "low", salt)
    rank = F.rank().over(
        span_window.orderBy(asc_nulls_last("doc_id"), "text_hash", "start")
    )
    return (
        texts.mapInArrow(hash_spans, _SPAN_SCHEMA)
        .withColumn("place", rank)
        .filter("seen OR place > 1")
        .groupBy(DOCUMENT_KEY)
        .agg(collect_set(struct("start", "end")).alias("repeats"))
        .select(*DOCUMENT_KEY, merge_spans(sort_array("repeats")).alias("note"))
    )


def _hash_spans(batch: pa.RecordBatch, config: SpanConfig) -> pa.RecordBatch:
    """Hash a batch's spans. In-batch duplicates are flagged ``seen`` and merged if they overlap."""
    batch = _deduplicate_and_sort_by_key(batch)
    texts = batch["text"]
    chunks = slice_by_bytes(texts, SLICE_BYTES)
    spans = pa.concat_batches(
        [
            extract_spans(texts[chunk].to_pylist(), config, chunk.start)
            for chunk in chunks
        ]
    )
    rows, starts, ends = (np.array(spans[column]) for column in ("row", "start", "end"))
    # Dictionary indices are assigned in order of first occurrence.
    digest_ids = spans["digest"].dictionary_encode().indices.to_numpy()
    seen = np.diff(np.maximum.accumulate(digest_ids), prepend=-1) == 0

    duplicate_indices = np.flatnonzero(seen)
    row_offsets = rows[duplicate_indices] << 32
    running_max_end = np.maximum.accumulate(
        np.append(-1, row_offsets + ends[duplicate_indices])
    )
    group_starts = np.flatnonzero(
        row_offsets + starts[duplicate_indices] > running_max_end[:-1]
    )
    ends[duplicate_indices[group_starts]] = np.maximum.reduceat(
        ends[duplicate_indices], group_starts
    )
    keep_mask = ~seen
    keep_mask[duplicate_indices[group_starts]] = True

    hashes = np.frombuffer(spans["digest"].buffers()[1], _SPAN_HASH_DTYPE, len(spans))
    keys = batch.select(DOCUMENT_KEY).take(rows)
    span_columns = {
        "start": starts.astype(np.int32),
        "end": ends.astype(np.int32),
        "high": hashes["high"],
        "low": hashes["low"],
        "seen": seen,
    }
    return pa.record_batch(dict(zip(DOCUMENT_KEY, keys.columns)) | span_columns).filter(
        keep_mask
    )


def _deduplicate_and_sort_by_key(batch: pa.RecordBatch) -> pa.RecordBatch:
    keys = zip(*batch.select(DOCUMENT_KEY).to_pydict().values())
    unique_indices = list({key: row for row, key in enumerate(keys)}.values())
    return batch.take(unique_indices).sort_by(
        [(column, "ascending") for column in DOCUMENT_KEY]
    )
