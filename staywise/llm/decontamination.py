"""Detect benchmark contamination in documents using case-insensitive, approximate substring matching."""

from __future__ import annotations

import math
import sys
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staywise.llm.arrays import (
    flatten_list_fields,
    list_lengths,
    merge_intervals,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    build_struct_lists,
)
from staywise.llm.columns import (
    join_as_struct,
    broadcast,
    pack_rows,
    sanitize_text,
    document_key,
    unpack_rows,
    with_computed_columns,
)
from staywise.llm.qgram_search import SEPARATOR, QgramIndex
from staywise.operators.execution import unique_column_name
from staywise.sources.scratch import StagingWorkspace

BLOCK_CHARS = 4_000_000

# Longer items are split so that no item exceeds the block size.
_LONG_ITEM_CHARS = 20_000
_SPACE = np.uint32(ord(" "))
_LEAKS_SCHEMA = "array<struct<item_id: long, start: long, end: long>>"


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a benchmark item. Case is ignored, and non-alphanumeric runs collapse to one space.

    Attributes:
        passage_chars: the minimum length of a matching substring, which may start anywhere in the item.
            A shorter item must match in full.
        error_rate: the edits allowed per character of the matched substring.
        q: the length of the character q-grams that the filter counts.
        min_item_chars: shorter items are ignored, because they match uncontaminated text by chance.
    """

    passage_chars: int = 80
    error_rate: float = 0.1
    q: int = 8
    min_item_chars: int = 24

    def __post_init__(self):
        if (
            not 2 <= self.q <= min(self.min_item_chars, self.passage_chars)
            or not 0 <= self.error_rate * self.q < 1
        ):
            raise ValueError(
                "q must be at least 2, fit into every item and passage, and be below 1 / error_rate"
            )

    def passages(self, item: str) -> list[str]:
        """Return a normalized item whole or, if very long, as passages overlapping by the maximum search length."""
        overlap_chars = 2 * self.passage_chars
        starts = (
            range(0, max(len(item) - overlap_chars, 1), _LONG_ITEM_CHARS)
            if len(item) >= self.min_item_chars
            else []
        )
        return [
            item[start : start + _LONG_ITEM_CHARS + overlap_chars] for start in starts
        ]


def with_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: OverlapConfig = OverlapConfig(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add ``leaks``: the ``item_id`` of each matched item, and the match's ``start`` and ``end`` in code points.

    The array is sorted, and empty for clean, null or empty text. Null and empty items match nothing, a null
    ``item_id`` is reported as null, and items with identical text are deduplicated to their minimum id.
    Long texts and items are not truncated. Each input row yields one output row, even if it is a duplicate or has
    no id. Other columns are preserved, including nulls, unless the output column has the same name.

    The benchmark is broadcast in blocks of about ``block_chars``, and the corpus is scanned once per block.
    A single block requires no shuffle of the corpus.
    """

    def split_items(items: pa.Array) -> dict:
        is_alnum = _build_alphanumeric_mask()
        normalized = (
            _normalize(items.slice(row, 1), is_alnum, 0)[0] for row in range(len(items))
        )
        return {
            "passages": [
                config.passages(code_points.tobytes().decode("utf-32-le").strip())
                for code_points in normalized
            ]
        }

    items = with_computed_columns(
        benchmark.select(F.col("item_id").cast("long"), "text"),
        split_items,
        "passages array<string>",
    )
    passages = items.select("item_id", F.explode("passages").alias("passage")).groupBy(
        "passage"
    )
    with StagingWorkspace(documents.sparkSession) as workspace:
        passages = workspace.stage(passages.agg(F.min("item_id").alias("item_id")))
        num_blocks = math.ceil(
            (passages.agg(F.sum(F.length("passage"))).first()[0] or 1) / block_chars
        )

        def collect_block(block_id: int) -> pa.Table:
            return passages.filter(
                f"pmod(xxhash64(passage), {num_blocks}) = {block_id}"
            ).toArrow()

        if num_blocks == 1:
            return _search_block(documents, collect_block(0), config)
        texts = documents.select(document_key().alias("key"), "text")
        previous_col = unique_column_name(documents, "_earlier")
        block_results = (
            _search_block(texts, collect_block(block_id), config)
            for block_id in range(1, num_blocks)
        )
        leaks = reduce(
            DataFrame.union,
            (
                workspace.stage(df.select("key", F.explode("leaks")))
                for df in block_results
            ),
        )
        joined = join_as_struct(
            documents,
            document_key(),
            leaks.groupBy("key").agg(F.collect_set("col").alias("leaks")),
            previous_col,
        )
        return _search_block(
            joined, collect_block(0), config, F.col(previous_col)["leaks"]
        ).drop(previous_col)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return the documents that match no benchmark item, with all columns unchanged."""
    return unpack_rows(
        with_leaks(pack_rows(documents), benchmark, config).filter(F.size("leaks") == 0)
    )


def _search_block(
    documents: DataFrame,
    passages: pa.Table,
    config: OverlapConfig,
    previous_leaks: Column | None = None,
) -> DataFrame:
    """Add ``leaks`` for one block of passages, merged with any ``previous_leaks`` from other blocks."""
    lengths = pc.utf8_length(passages["passage"]).to_numpy().astype(np.int64)
    passage_code_points = _to_code_points("".join(passages["passage"].to_pylist()))
    index = QgramIndex(
        passage_code_points, lengths, config.q, config.error_rate, config.passage_chars
    )
    index_broadcast = broadcast(
        documents.sparkSession,
        (index, passages["item_id"].combine_chunks(), _build_alphanumeric_mask()),
    )

    def find_leaks(texts: pa.Array, known_leaks: pa.Array) -> dict:
        worker_index, item_ids, is_alnum = index_broadcast.value
        padding = worker_index.barrier_width
        code_points, source_positions, offsets = _normalize(texts, is_alnum, padding)
        pattern_ids, starts, ends, _ = worker_index.search(code_points)
        doc_indices = (
            np.searchsorted(offsets, source_positions[(starts + ends) // 2], "right")
            - 1
        )
        starts = np.maximum(source_positions[starts] - offsets[doc_indices], 0)
        ends = (
            np.minimum(
                source_positions[ends - 1] + 1, offsets[doc_indices + 1] - padding
            )
            - offsets[doc_indices]
        )

        known_columns = lengths_to_segment_ids(
            list_lengths(known_leaks)
        ), *flatten_list_fields(known_leaks, "start", "end")
        doc_indices, starts, ends = map(
            np.append, (doc_indices, starts, ends), known_columns
        )
        matched_ids = pa.concat_arrays(
            [item_ids.take(pattern_ids), known_leaks.flatten().field("item_id")]
        )
        ranks = pc.rank(
            matched_ids, null_placement="at_start", tiebreaker="dense"
        ).to_numpy()
        rows, ends = merge_intervals(starts, ends, doc_indices, ranks)
        return {
            "leaks": build_struct_lists(
                doc_indices[rows],
                len(texts),
                item_id=matched_ids.take(rows),
                start=starts[rows],
                end=ends,
            )
        }

    inputs = [
        sanitize_text(),
        F.lit(None).cast(_LEAKS_SCHEMA) if previous_leaks is None else previous_leaks,
    ]
    return with_computed_columns(
        documents, find_leaks, f"leaks {_LEAKS_SCHEMA}", inputs
    )


def _normalize(
    texts: pa.Array, is_alnum: np.ndarray, padding: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the texts' normalized code points, with ``padding`` separators around each text.

    Also returns each code point's position and each text's start offset, before runs of spaces were collapsed.
    """
    lowercased = pc.utf8_lower(texts).to_pylist()
    offsets = padding + lengths_to_offsets([len(text) + padding for text in lowercased])
    code_points = _to_code_points((" " * padding).join(["", *lowercased, ""]))
    code_points = np.where(is_alnum.take(code_points), code_points, _SPACE)
    code_points[concat_ranges(offsets - padding, np.full(len(offsets), padding))] = (
        SEPARATOR
    )
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= code_points[:-1] != _SPACE
    source_positions = np.flatnonzero(keep_mask)
    return code_points[source_positions], source_positions, offsets


def _build_alphanumeric_mask() -> np.ndarray:
    """Build a boolean lookup table, indexed by code point, that marks letters and digits."""
    return np.char.isalnum(np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1"))


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
