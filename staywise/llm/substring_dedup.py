"""Remove passages that are exact or near duplicates of a passage in an earlier document.

1. Build compact windows for each text under several hash functions, and match each window to the first window
   in the corpus with the same min-hash. A passage shared by a million documents therefore produces a million
   matches rather than a match for every pair.
2. Treat each document's matches as intervals of passages. Passages covered by enough hash functions become
   candidates, which are verified exactly against the matched excerpt of each earlier document.
3. The previous steps only check each min-hash's first occurrence, which may contain just part of a passage.
   Passages that match under every hash function but have no verbatim source are therefore compared with each
   other by their full content. This guarantees that every exact duplicate is removed.
4. Check the remaining passages with enough votes against the other earlier sources, until one is verified or
   none is left. Those sources are not first occurrences, so they have enough votes themselves, and only such
   passages are indexed, deduplicated by content. The rarest shingle shared by two similar passages is among the
   rarest of both (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006), which avoids an all-pairs comparison
   of the documents that contain a frequent line.

Only windows, and the words and shingles of documents with candidates, are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staywise.llm import arrays
from staywise.llm.columns import (
    join_as_struct,
    map_slices,
    pack_rows,
    sanitize_text,
    unpack_rows,
    with_computed_columns,
)
from staywise.llm.compact_windows import (
    CompactWindows,
    build_compact_windows,
    compare_aligned,
    compute_set_sizes,
)
from staywise.llm.words import SHINGLE_WORDS, Words, hash_lowercase_words
from staywise.operators.execution import unique_column_name
from staywise.operators.joins import salted_join
from staywise.sources.scratch import StagingWorkspace

WINDOWS_PER_SALT = 2_000

# Fraction of documents sampled to detect hot min-hashes. Hot keys affect only partitioning, not results.
_HOT_KEY_SAMPLE = 0.02
_MAX_HOT_KEYS = 100_000
# The low byte of a window's key stores the index of its hash function.
_MAX_HASHES = 256
_SPANS = "array<struct<start: long, end: long, source_id: long>>"
# A shingle's sources are searched in rounds: one block first, then a range that grows geometrically.
_HOLDERS_PER_BLOCK = 16
_TURN_GROWTH = 16
# Once the total block count across probes is at most this, a single round processes them all.
_BLOCKS_IN_LAST_TURN = 2**15
_PASSAGES_AT_ONCE = 2**13
# Grouping key for probes: those with equal values share the same candidate sources.
_KIND = ["shingle", "size", "max_size"]


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Settings for detecting duplicate passages. Matching is case-insensitive.

    Attributes:
        words: the passage length in words, which is also the minimum length of a removed span.
        similarity: the minimum Jaccard similarity between two passages' shingle sets.
        shingle_words: the shingle length in words.
        hashes: the number of hash functions.
        votes: the number of hash functions that must match for a candidate. With the defaults, candidate recall is
            98% for an isolated passage exactly at the similarity threshold, and higher for longer or closer matches.
        seed: the seed for the hash functions.
    """

    words: int = 50
    similarity: float = 0.8
    shingle_words: int = SHINGLE_WORDS
    hashes: int = 6
    votes: int = 3
    seed: int = 0

    def __post_init__(self):
        if not (
            1 <= self.shingle_words < self.words
            and 1 <= self.votes <= self.hashes <= _MAX_HASHES
        ):
            raise ValueError(
                "A passage must be longer than a shingle, and votes from 1 to hashes, at most 256"
            )
        if not 0 < self.similarity <= 1:
            raise ValueError(
                f"similarity must be above 0 and at most 1, not {self.similarity}"
            )

    @property
    def shingles(self) -> int:
        """The number of shingles in a passage."""
        return self.words - self.shingle_words + 1


def with_deduplicated_text(
    documents: DataFrame,
    passages: SubstringDedupConfig = SubstringDedupConfig(),
    windows_per_salt: int = WINDOWS_PER_SALT,
) -> DataFrame:
    """Add ``repeats``, ``n_repeated_words`` and ``cut_text``, the text with duplicate spans removed.

    Each span has ``start`` and ``end`` word offsets and the ``source_id`` of a document with a lower id that
    contains the span or its beginning. First occurrences are kept, as are passages repeated only within one
    document. Rows that share an id are never deduplicated against each other. A row with a null id uses a very
    large surrogate id derived from its text. Null texts stay null and, like texts that are too short, have no
    duplicate spans. Long texts are searched in full. Each input row produces one output row. Other columns pass
    through, nulls included, unless an output column has the same name.
    """
    texts = documents.select(sanitize_text().alias("text"), _dedup_key().alias("key"))
    spans_col = unique_column_name(documents, "_spans")
    with StagingWorkspace(documents.sparkSession) as workspace:
        matches = _match_windows(
            texts.select("text", "key.doc"), passages, windows_per_salt, workspace
        )
        candidates = workspace.stage(_merge_match_intervals(matches, passages))
        words = workspace.stage(_hash_candidate_words(texts, candidates))
        verified = workspace.stage(_verify_candidates(words, candidates, passages))
        verbatim = workspace.stage(
            _match_unresolved_passages(verified, passages, workspace)
        )
        span_dfs = [
            verified,
            verbatim,
            *_search_fallback_sources(words, verified, verbatim, passages, workspace),
        ]
        spans = reduce(
            DataFrame.union,
            (df.select("key", F.explode("spans").alias("span")) for df in span_dfs),
        )
        spans_by_doc = spans.groupBy("key").agg(F.collect_set("span").alias("parts"))
        merged_spans = with_computed_columns(
            spans_by_doc, _merge_spans, f"spans {_SPANS}", ["parts"]
        ).drop("parts")
        joined = join_as_struct(documents, _dedup_key(), merged_spans, spans_col)

    schema = f"repeats {_SPANS}, n_repeated_words long, cut_text string"
    affected_text = F.when(F.col(spans_col).isNotNull(), sanitize_text()).otherwise("")
    deduplicated = with_computed_columns(
        joined, _remove_spans, schema, [affected_text, F.col(spans_col)["spans"]]
    )
    return deduplicated.withColumn("cut_text", F.coalesce("cut_text", "text")).drop(
        spans_col
    )


def remove_repeats(
    documents: DataFrame, passages: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove duplicate spans from ``text``, keeping the same columns. Rows that lose all their words are dropped."""
    deduplicated = with_deduplicated_text(pack_rows(documents), passages)
    retained = deduplicated.filter(
        (F.size("repeats") == 0) | F.col("cut_text").rlike(r"\S")
    )
    return unpack_rows(
        retained.withColumn("row", F.col("row").withField("text", F.col("cut_text")))
    )


def _dedup_key() -> Column:
    text_hash = F.xxhash64("text")
    surrogate_id = F.shiftrightunsigned(text_hash, 2) + 2**62
    return F.struct(
        F.coalesce(F.col("doc_id").cast("long"), surrogate_id).alias("doc"),
        text_hash.alias("text_hash"),
    )


def _match_windows(
    texts: DataFrame,
    passages: SubstringDedupConfig,
    windows_per_salt: int,
    workspace: StagingWorkspace,
) -> DataFrame:
    """Return the ``source`` document and alignment ``shift`` for windows whose key occurs in multiple documents.

    A key's first window is excluded unless its min-hash is tied, in which case no match is guaranteed to align with it.
    """

    def build_windows(
        df: DataFrame, hot_keys: np.ndarray, salts: np.ndarray
    ) -> DataFrame:
        schema = "salt int, key long, doc long, first int, shape long"
        return map_slices(
            df, partial(_build_window_rows, passages, hot_keys, salts), schema
        )

    sampled = build_windows(
        texts.sample(_HOT_KEY_SAMPLE, seed=passages.seed), np.zeros(0), np.zeros(0)
    )
    salt_counts = sampled.groupBy("key").agg(
        F.ceil(F.count("*") / _HOT_KEY_SAMPLE / windows_per_salt).alias("salts")
    )
    hot_key_table = (
        salt_counts.filter("salts > 1")
        .orderBy(F.desc("salts"))
        .limit(_MAX_HOT_KEYS)
        .toArrow()
        .sort_by("key")
    )

    window_spec = Window.partitionBy("key", "salt").orderBy("doc", "first")
    window_spec = window_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    windows = build_windows(
        texts, hot_key_table["key"].to_numpy(), hot_key_table["salts"].to_numpy()
    )
    first_occurrence = F.struct(
        *[
            F.first(name).over(window_spec).alias(name)
            for name in ("doc", "first", "shape")
        ]
    )
    windows = windows.withColumns(
        {"holder": first_occurrence, "last_doc": F.last("doc").over(window_spec)}
    )
    is_match = F.expr(
        "holder.doc < last_doc AND (doc > holder.doc OR first > holder.first OR shape % 2 = 1)"
    )
    windows = windows.filter((F.col("salt") > 0) | is_match).withColumn(
        "hash_no", F.pmod("key", F.lit(_MAX_HASHES))
    )
    windows = workspace.stage(
        windows.withColumn("key", F.when(F.col("salt") > 0, F.col("key")))
    )

    if len(hot_key_table):
        salted = windows.filter("salt > 0")
        key_bounds = salted.groupBy("key").agg(
            F.min("holder").alias("holder"), F.max("last_doc").alias("last_doc")
        )
        salted_matches = (
            salted.drop("holder", "last_doc")
            .join(F.broadcast(key_bounds), "key")
            .filter(is_match)
        )
        windows = windows.filter("salt = 0").unionByName(salted_matches)
    centre, source_centre = (
        f"({prefix}first + {prefix}shape div 2 % {passages.shingles})"
        for prefix in ("", "holder.")
    )
    size_expr = f"shape div {2 * passages.shingles} AS size"
    return windows.selectExpr(
        "doc",
        "hash_no",
        "first",
        size_expr,
        "holder.doc AS source",
        f"{source_centre} - {centre} AS shift",
    )


def _build_window_rows(
    passages: SubstringDedupConfig,
    hot_keys: np.ndarray,
    salts: np.ndarray,
    texts: pa.Array,
    docs: pa.Array,
) -> dict:
    """Build one row per window, salting hot keys.

    These rows are the largest shuffle, so ``shape`` packs the window's size, the offset from its ``first`` passage
    to its centre, and its tie flag.
    """
    words, offsets = hash_lowercase_words(texts)
    shingles = arrays.rolling_hashes(words, passages.shingle_words)
    starts = offsets[:-1]
    ends = offsets[1:] - passages.shingle_words + 1
    windows_by_hash = (
        build_compact_windows(
            arrays.mix64(shingles + seed) << 8 | hash_no,
            starts,
            ends,
            passages.shingles,
        )
        for hash_no, seed in enumerate(
            arrays.seeded_hashes(passages.seed, passages.hashes)
        )
    )
    windows = CompactWindows(*map(np.concatenate, zip(*windows_by_hash)))
    row_ids = np.searchsorted(offsets, windows.centres, "right") - 1
    keys = windows.keys.view(np.int64)
    doc_ids = docs.to_numpy()[row_ids]
    salt_counts = arrays.look_up(hot_keys, salts, keys, 0)
    salt_buckets = arrays.mix64(doc_ids.view(np.uint64)).view(np.int64) % np.maximum(
        salt_counts, 1
    )
    return {
        "key": keys,
        "salt": salt_buckets + (salt_counts > 0),
        "doc": doc_ids,
        "first": windows.firsts - offsets[row_ids],
        "shape": 2
        * (
            (windows.ends - windows.firsts) * passages.shingles
            + windows.centres
            - windows.firsts
        )
        + windows.tied,
    }


def _merge_match_intervals(
    matches: DataFrame, passages: SubstringDedupConfig
) -> DataFrame:
    """Merge matches per ``doc`` into passage intervals: ``candidates`` to verify, ``voted`` and ``unanimous``."""

    def sweep_intervals(lists: pa.Array, docs: pa.Array) -> dict:
        firsts, sizes, sources, shifts = arrays.flatten_list_fields(
            lists, "first", "size", "source", "shift"
        )
        lengths = arrays.list_lengths(lists)
        row_ids = arrays.lengths_to_segment_ids(lengths)
        ends = firsts + sizes
        offsets = arrays.lengths_to_offsets(
            arrays.reduce_segments(ends, arrays.lengths_to_offsets(lengths), np.maximum)
            + 1
        )
        lows = firsts + offsets[row_ids]
        highs = ends + offsets[row_ids]
        is_earlier = sources < docs.to_numpy()[row_ids]

        candidate_cumsum = arrays.lengths_to_offsets(
            arrays.count_interval_coverage(
                lows[is_earlier], highs[is_earlier], offsets[-1]
            )
            >= passages.votes
        )
        match_indices = np.flatnonzero(
            is_earlier & (candidate_cumsum[highs] > candidate_cumsum[lows])
        )
        indices, merged_ends = arrays.merge_intervals(
            *(
                column[match_indices]
                for column in (firsts, ends, row_ids, sources, shifts)
            )
        )
        indices = match_indices[indices]
        candidate_fields = {
            "source": sources[indices],
            "shift": shifts[indices],
            "first": firsts[indices],
            "end": merged_ends,
        }

        votes = arrays.count_interval_coverage(lows, highs, offsets[-1])
        result = {
            "candidates": arrays.build_struct_lists(
                row_ids[indices], len(docs), **candidate_fields
            )
        }
        for name, min_votes in (
            ("voted", passages.votes),
            ("unanimous", passages.hashes),
        ):
            starts, stops = arrays.find_true_intervals(votes >= min_votes)
            interval_row_ids = np.searchsorted(offsets, starts, "right") - 1
            result[name] = arrays.build_struct_lists(
                interval_row_ids,
                len(docs),
                first=starts - offsets[interval_row_ids],
                size=stops - starts,
            )
        return result

    distinct_matches = F.collect_set(
        F.struct("hash_no", "first", "size", "source", "shift")
    ).alias("matches")
    matches_by_doc = (
        matches.groupBy("doc")
        .agg(distinct_matches)
        .filter(F.size("matches") >= passages.votes)
    )
    schema = """candidates array<struct<source: long, shift: int, first: int, end: int>>,
        voted array<struct<first: int, size: int>>, unanimous array<struct<first: int, size: int>>"""
    intervals = with_computed_columns(
        matches_by_doc, sweep_intervals, schema, ["matches", "doc"]
    )
    return intervals.drop("matches").filter("size(voted) > 0")


def _hash_candidate_words(texts: DataFrame, candidates: DataFrame) -> DataFrame:
    """Hash the ``words`` of each document that is the query (``asks``) or source (``is_source``) in a comparison."""
    candidate_pairs = candidates.select("doc", F.inline("candidates"))
    roles = _assign_roles(candidates.select("doc"), candidate_pairs.select("source"))

    def hash_words(batch: pa.Array) -> dict:
        hashes, offsets = hash_lowercase_words(batch)
        return {"words": pa.ListArray.from_arrays(offsets, hashes.astype(np.int32))}

    hashed = with_computed_columns(
        join_as_struct(texts, F.col("key.doc"), roles, "role", "inner"),
        hash_words,
        "words array<int>",
    )
    return hashed.select("key", "role.asks", "role.is_source", "words")


def _assign_roles(asking: DataFrame, sources: DataFrame) -> DataFrame:
    """Flag each document id (``key``) as a query (``asks``), a source (``is_source``) or both."""
    roles = asking.selectExpr("doc", "true AS asks", "false AS is_source")
    roles = roles.union(sources.selectExpr("source", "false", "true"))
    return roles.groupBy(F.col("doc").alias("key")).agg(
        *[F.max(role).alias(role) for role in ("asks", "is_source")]
    )


def _verify_candidates(
    words: DataFrame, candidates: DataFrame, passages: SubstringDedupConfig
) -> DataFrame:
    """Return verified ``spans`` and ``unsettled`` passages (unanimous, but with no exact match) per document ``key``.

    ``shingles`` covers the voted passages with no exact match. On each shingle, ``begins`` marks the start of such
    a passage, and ``asks`` marks a passage that still needs a source.
    """
    candidate_pairs = candidates.select("doc", F.inline("candidates"))
    sources = words.filter("is_source").selectExpr("key.doc AS source", "words")
    start_expr = "greatest(first, -shift)"
    excerpt_expr = f"slice(words, {start_expr} + shift + 1, greatest(end - {start_expr} + {passages.words - 1}, 0))"
    excerpts = salted_join(
        candidate_pairs, [sources], ["source"], "doc", "inner"
    ).groupBy("doc")
    excerpts = excerpts.agg(
        F.expr(
            f"collect_set(struct(source, {start_expr} AS first, {excerpt_expr} AS words)) AS excerpts"
        )
    )
    queries = (
        words.filter("asks")
        .select("key", "key.doc", "words")
        .join(candidates, "doc")
        .join(excerpts, "doc", "left")
    )
    schema = f"""spans {_SPANS}, unsettled array<struct<content: long, first: long, size: long>>,
        shingles array<struct<shingle: long, place: int, begins: byte, asks: byte>>"""
    verified = with_computed_columns(
        queries,
        partial(_verify_batch, passages),
        schema,
        ["words", "excerpts", "voted", "unanimous"],
    )
    return verified.select("key", "spans", "unsettled", "shingles")


def _verify_batch(
    passages: SubstringDedupConfig,
    word_lists: pa.Array,
    excerpts: pa.Array,
    voted: pa.Array,
    unanimous: pa.Array,
) -> dict:
    words = word_lists.flatten().to_numpy().astype(np.uint64)
    offsets = arrays.lengths_to_offsets(arrays.list_lengths(word_lists))
    (starts, ends, sources, *similar_runs), is_verbatim = _find_similar_spans(
        passages, words, offsets, excerpts
    )
    span_row_ids = np.searchsorted(offsets, starts, "right") - 1
    spans = {
        "start": starts - offsets[span_row_ids],
        "end": ends - offsets[span_row_ids],
        "source_id": sources,
    }

    def find_non_verbatim(intervals: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        firsts, sizes = arrays.flatten_list_fields(intervals, "first", "size")
        row_ids = np.repeat(
            arrays.lengths_to_segment_ids(arrays.list_lengths(intervals)), sizes
        )
        positions = offsets[row_ids] + arrays.concat_ranges(firsts, sizes)
        is_unresolved = ~is_verbatim.take(positions, mode="clip") & (
            positions + passages.words <= offsets[row_ids + 1]
        )
        return row_ids[is_unresolved], positions[is_unresolved]

    _, positions = find_non_verbatim(voted)
    uncovered_cumsum = arrays.lengths_to_offsets(
        arrays.count_interval_coverage(starts, ends, len(words)) == 0
    )
    is_start, needs_source = np.zeros((2, len(words)), np.int8)
    is_start[positions] = 1
    is_similar = arrays.count_interval_coverage(*similar_runs, len(words)) > 0
    needs_source[positions] = ~is_similar[positions] & (
        uncovered_cumsum[positions + passages.words] > uncovered_cumsum[positions]
    )
    shingle_indices = np.flatnonzero(
        arrays.count_interval_coverage(
            positions, positions + passages.shingles, len(words)
        )
    )
    shingle_row_ids = np.searchsorted(offsets, shingle_indices, "right") - 1
    hashes = arrays.rolling_hashes(words, passages.shingle_words)[shingle_indices].view(
        np.int64
    )
    shingles = {
        "shingle": hashes,
        "place": shingle_indices - offsets[shingle_row_ids],
        "begins": is_start[shingle_indices],
        "asks": needs_source[shingle_indices],
    }

    row_ids, positions = find_non_verbatim(unanimous)
    content_hashes = arrays.rolling_hashes(words, passages.words)[positions]
    run_offsets = arrays.find_run_offsets(
        content_hashes, positions - np.arange(len(positions))
    )
    run_starts = run_offsets[:-1]
    unresolved = {
        "content": content_hashes[run_starts].view(np.int64),
        "first": (positions - offsets[row_ids])[run_starts],
    }
    return {
        "spans": arrays.build_struct_lists(span_row_ids, len(word_lists), **spans),
        "unsettled": arrays.build_struct_lists(
            row_ids[run_starts],
            len(word_lists),
            **unresolved,
            size=np.diff(run_offsets),
        ),
        "shingles": arrays.build_struct_lists(
            shingle_row_ids, len(word_lists), **shingles
        ),
    }


def _find_similar_spans(
    passages: SubstringDedupConfig,
    words: np.ndarray,
    offsets: np.ndarray,
    excerpts: pa.Array,
) -> tuple:
    """Return the starts, ends and sources of runs of passages that are similar to their aligned excerpts.

    Each run is trimmed to its first and last shared shingle so that it excludes the surrounding text.
    Two additional rows hold each run's passage interval before trimming.
    Also returns a mask of the positions whose passage exactly matches an excerpt.
    """
    sources, firsts = arrays.flatten_list_fields(excerpts, "source", "first")
    row_ids = arrays.lengths_to_segment_ids(arrays.list_lengths(excerpts))
    excerpt_words = excerpts.flatten().field("words")
    starts = offsets[row_ids] + firsts
    excerpt_lengths = arrays.list_lengths(excerpt_words)
    lengths = np.clip(offsets[row_ids + 1] - starts, 0, excerpt_lengths)
    positions = arrays.concat_ranges(starts, lengths)
    pair_ids = arrays.lengths_to_segment_ids(lengths)
    source_words = (
        excerpt_words.flatten()
        .to_numpy()[
            arrays.concat_ranges(
                arrays.lengths_to_offsets(excerpt_lengths)[:-1], lengths
            )
        ]
        .astype(np.uint64)
    )
    shingles = (
        arrays.rolling_hashes(side, passages.shingle_words)
        for side in (words[positions], source_words)
    )
    similarity, is_shared = compare_aligned(*shingles, passages.shingles)

    in_bounds = arrays.concat_ranges(0, lengths) + passages.words <= lengths[pair_ids]
    lows, highs = arrays.find_true_intervals(
        (similarity >= passages.similarity) & in_bounds[: len(similarity)]
    )
    runs = (positions[lows], positions[lows] + highs - lows)
    shared_indices = np.flatnonzero(is_shared)
    lows = shared_indices[np.searchsorted(shared_indices, lows)]
    highs = (
        shared_indices[
            np.searchsorted(shared_indices, highs + passages.shingles - 1) - 1
        ]
        + passages.shingle_words
    )
    spans = np.array(
        [
            positions[lows],
            positions[lows] + highs - lows,
            sources[pair_ids[lows]],
            *runs,
        ]
    )

    mismatch_cumsum = arrays.lengths_to_offsets(words[positions] != source_words)
    passage_starts = np.flatnonzero(in_bounds)
    is_verbatim = np.zeros(len(words) + 1, bool)
    is_verbatim[
        positions[
            passage_starts[
                mismatch_cumsum[passage_starts]
                == mismatch_cumsum[passage_starts + passages.words]
            ]
        ]
    ] = True
    return spans[:, highs - lows >= passages.words], is_verbatim


def _match_unresolved_passages(
    verified: DataFrame, passages: SubstringDedupConfig, workspace: StagingWorkspace
) -> DataFrame:
    """Return, per document ``key``, the ``spans`` of unresolved passages that also occur in an earlier document."""
    unresolved = verified.select("key", F.inline("unsettled"))
    sources = unresolved.groupBy("content").agg(
        F.min("key.doc").alias("source_id"), F.max("key.doc").alias("last_doc")
    )
    # Stage the sources so they enter the join as a plain shuffle, which lets AQE split a hot passage's partition.
    duplicates = unresolved.join(
        workspace.stage(sources.filter("source_id < last_doc")), "content"
    ).filter("key.doc > source_id")
    end_expr = f"first + size + {passages.words - 1}"
    return duplicates.groupBy("key").agg(
        F.expr(
            f"collect_set(struct(first AS start, {end_expr} AS end, source_id)) AS spans"
        )
    )


def _search_fallback_sources(
    words: DataFrame,
    verified: DataFrame,
    verbatim: DataFrame,
    passages: SubstringDedupConfig,
    workspace: StagingWorkspace,
) -> Iterator[DataFrame]:
    """Yield each round's ``spans`` per document ``key`` for passages not verified against a first occurrence.

    Each candidate source of a probe group is assigned to one block, which spreads a hot shingle across tasks.
    Verified passages are dropped from later rounds, which continue until the rest have been checked against every block.
    """
    probes, sources = _assign_source_blocks(
        *_build_probes_and_postings(verified, verbatim, passages, workspace), workspace
    )
    max_blocks, total_blocks = probes.agg(F.max("blocks"), F.sum("blocks")).first()
    if not max_blocks:
        return
    sources = workspace.stage(sources)
    roles = _assign_roles(probes.select("key.doc"), sources.select("source"))
    words = join_as_struct(words, F.col("key.doc"), roles, "role", "inner")
    words = workspace.stage(words.select("key", "role.asks", "role.is_source", "words"))

    start_block, end_block = 0, 1
    while max_blocks:
        end_block = max_blocks if total_blocks <= _BLOCKS_IN_LAST_TURN else end_block
        round_probes = probes.selectExpr(
            *(
                "key",
                "place",
                *_KIND,
                "array_min(asking) AS first",
                "array_max(asking) AS last",
            ),
            f"explode(sequence({start_block}, least({end_block}, blocks) - 1)) AS block",
        )
        # These tables are far larger than their file sizes suggest, so they must not be broadcast.
        round_sources = sources.filter(
            F.col("block").between(start_block, end_block - 1)
        ).hint("merge")
        pairs = round_probes.join(round_sources, [*_KIND, "block"]).filter(
            "source < key.doc"
        )
        matches = workspace.stage(_verify_pairs(pairs, words, passages))
        yield matches
        if max_blocks <= end_block:
            return
        probes = workspace.stage(
            _filter_unresolved_probes(
                probes.filter(F.col("blocks") > end_block), matches
            )
        )
        max_blocks, total_blocks = probes.agg(F.max("blocks"), F.sum("blocks")).first()
        start_block = end_block
        end_block = end_block * _TURN_GROWTH


def _assign_source_blocks(
    probes: DataFrame, holders: DataFrame, workspace: StagingWorkspace
) -> tuple[DataFrame, DataFrame]:
    """Return the probes that have an earlier candidate source, with their ``blocks`` count, and each group's sources.

    Each shingle set must be within the other's size limit. Set sizes never exceed the passage length, so the number
    of probe groups per shingle is bounded regardless of how many documents contain it.
    """
    probe_groups = (
        probes.groupBy(*_KIND)
        .agg(F.max("key.doc").alias("last_doc"))
        .groupBy(F.col("shingle").alias("key"))
    )
    probe_groups = probe_groups.agg(
        F.collect_list(F.struct("size", "max_size", "last_doc")).alias("kinds")
    )
    is_compatible = "its_size <= kind.max_size AND kind.size <= its_max_size AND source < kind.last_doc"
    sources = join_as_struct(holders, F.col("shingle"), probe_groups, "asked", "inner")
    sources = sources.selectExpr(
        "shingle",
        "source",
        "its_place",
        f"inline(filter(asked.kinds, kind -> {is_compatible}))",
    )
    sources, group_key = workspace.stage(sources.drop("last_doc").distinct()), F.struct(
        *_KIND
    )

    block_count = F.ceil(F.count("*") / _HOLDERS_PER_BLOCK).alias("blocks")
    group_stats = sources.groupBy(*_KIND).agg(
        block_count, F.min("source").alias("first_doc")
    )
    group_stats = group_stats.select(group_key.alias("key"), "blocks", "first_doc")
    probes, sources = (
        join_as_struct(side, group_key, group_stats, "total", "inner", sparse=False)
        for side in (probes, sources)
    )
    probes = probes.filter("total.first_doc < key.doc").withColumn(
        "blocks", F.col("total.blocks")
    )
    return probes.drop("total"), sources.withColumn(
        "block", F.expr("pmod(xxhash64(source), total.blocks)")
    ).drop("total")


def _filter_unresolved_probes(probes: DataFrame, found: DataFrame) -> DataFrame:
    """Remove the passages covered by the ``runs`` in ``found`` from the probes."""
    resolved = found.select("key", F.inline("runs")).selectExpr(
        "key", "explode(sequence(start, end - 1)) AS asking"
    )
    unresolved = probes.withColumn("asking", F.explode("asking")).join(
        resolved.hint("merge"), ["key", "asking"], "left_anti"
    )
    return unresolved.groupBy(*probes.drop("asking").columns).agg(
        F.collect_list("asking").alias("asking")
    )


def _build_probes_and_postings(
    verified: DataFrame,
    verbatim: DataFrame,
    passages: SubstringDedupConfig,
    workspace: StagingWorkspace,
) -> tuple[DataFrame, DataFrame]:
    """Build the shingle probes for the query passages (``asking``) and an inverted index of source positions."""
    unresolved = verified.filter("size(shingles) > 0").select(
        "shingles", "key", "key.doc"
    )
    unresolved = join_as_struct(unresolved, F.col("key"), verbatim, "copied").select(
        *unresolved.columns, "copied.spans"
    )
    postings = map_slices(
        unresolved.drop("key"),
        partial(_build_postings, passages),
        "shingle long, doc long, size int",
    )
    agg_exprs = (
        "min(doc) AS first_doc",
        "max(doc) AS last_doc",
        "count(*) AS holders",
        "min(size) AS least_size",
    )
    shingle_stats = (
        postings.groupBy("shingle")
        .agg(*map(F.expr, agg_exprs))
        .filter("first_doc < last_doc")
        .drop("last_doc")
    )
    shared_postings = join_as_struct(
        postings,
        F.col("shingle"),
        shingle_stats.withColumnRenamed("shingle", "key"),
        "total",
        "inner",
    )
    is_earlier = F.expr("tinyint(total.first_doc < doc) AS is_earlier")
    shared_shingles = F.collect_set(
        F.struct("shingle", "total.holders", "total.least_size", is_earlier)
    ).alias("shared")

    prefixes = unresolved.join(
        shared_postings.groupBy("doc").agg(shared_shingles).hint("merge"), "doc"
    )
    schema = """probes array<struct<shingle: long, place: int, size: int, max_size: int, asking: array<int>>>,
        entries array<struct<shingle: long, its_place: int, its_size: int, its_max_size: int>>"""
    prefixes = with_computed_columns(
        prefixes,
        partial(_build_prefixes, passages),
        schema,
        ["shingles", "spans", "shared"],
    )
    prefixes = workspace.stage(prefixes.select("key", "probes", "entries"))
    return prefixes.select("key", F.inline("probes")), prefixes.selectExpr(
        "key.doc AS source", "inline(entries)"
    )


def _uncopied_mask(
    passages: SubstringDedupConfig, lists: pa.Array, copied: pa.Array, flag_field: str
) -> np.ndarray:
    """Return the indices of flagged shingles, excluding those that start a passage inside a ``copied`` span."""
    positions, flags = arrays.flatten_list_fields(lists, "place", flag_field)
    row_ids, span_row_ids = (
        arrays.lengths_to_segment_ids(arrays.list_lengths(column))
        for column in (lists, copied)
    )
    starts, ends = arrays.flatten_list_fields(copied, "start", "end")
    bounds = np.searchsorted(
        (row_ids << 32) + positions,
        (span_row_ids << 32) + np.array([starts, ends - passages.words + 1]),
    )
    return np.flatnonzero(
        (flags > 0) & (arrays.count_interval_coverage(*bounds, len(positions)) == 0)
    )


def _first_occurrence_mask(
    passages: SubstringDedupConfig, lists: pa.Array, copied: pa.Array
) -> np.ndarray:
    """Return the start indices of passages not in a ``copied`` span, keeping only the first occurrence per text."""
    (shingles,) = arrays.flatten_list_fields(lists, "shingle")
    row_ids = arrays.lengths_to_segment_ids(arrays.list_lengths(lists))
    starts = _uncopied_mask(passages, lists, copied, "begins")
    content_hashes = arrays.rolling_hashes(
        shingles.view(np.uint64), passages.shingles
    ).view(np.int64)
    return starts[
        np.unique(content_hashes[starts] + row_ids[starts], return_index=True)[1]
    ]


def _build_postings(
    passages: SubstringDedupConfig, lists: pa.Array, docs: pa.Array, copied: pa.Array
) -> dict:
    """Build one posting per shingle of the first-occurrence passages, with the ``size`` of the smallest set containing it."""
    shingles, positions = arrays.flatten_list_fields(lists, "shingle", "place")
    row_ids = arrays.lengths_to_segment_ids(arrays.list_lengths(lists))
    starts = _first_occurrence_mask(passages, lists, copied)
    sizes, min_sizes = np.full((2, len(positions)), passages.shingles + 1, np.int32)
    sizes[starts] = compute_set_sizes(shingles, passages.shingles)[starts]
    for shift in range(passages.shingles):
        np.minimum(
            min_sizes[shift:], sizes[: len(sizes) - shift], out=min_sizes[shift:]
        )
    indices = np.flatnonzero(min_sizes <= passages.shingles)
    return {
        "shingle": shingles[indices],
        "doc": docs.take(row_ids[indices]),
        "size": min_sizes[indices],
    }


def _build_prefixes(
    passages: SubstringDedupConfig, lists: pa.Array, copied: pa.Array, shared: pa.Array
) -> dict:
    """Return the rarest shingles of query passages as ``probes`` and of candidate source passages as ``entries``."""
    shingles, positions = arrays.flatten_list_fields(lists, "shingle", "place")
    shared_shingles, *stats = arrays.flatten_list_fields(
        shared, "shingle", "holders", "least_size", "is_earlier"
    )
    row_ids, shared_row_ids = (
        arrays.lengths_to_segment_ids(arrays.list_lengths(column))
        for column in (lists, shared)
    )
    order = np.argsort(shared_shingles + shared_row_ids)
    stat_indices = arrays.look_up(
        (shared_shingles + shared_row_ids)[order], order, shingles + row_ids, -1
    )
    frequencies, min_sizes, is_earlier = (
        np.append(stat, 0)[stat_indices] for stat in stats
    )
    sizes = compute_set_sizes(shingles, passages.shingles)
    select_prefixes = partial(
        _select_prefix_shingles, passages, shingles, sizes, min_sizes
    )

    probe_indices, query_starts, max_sizes = select_prefixes(
        frequencies * is_earlier, _uncopied_mask(passages, lists, copied, "asks")
    )
    run_offsets = arrays.find_run_offsets(probe_indices, sizes[query_starts])
    probe_indices = probe_indices[run_offsets[:-1]]
    probes = {
        "shingle": shingles[probe_indices],
        "place": positions[probe_indices],
        "size": sizes[query_starts[run_offsets[:-1]]],
        "max_size": arrays.reduce_segments(max_sizes, run_offsets, np.maximum),
        "asking": pa.ListArray.from_arrays(run_offsets, positions[query_starts]),
    }

    entry_indices, source_starts, max_sizes = select_prefixes(
        frequencies, _first_occurrence_mask(passages, lists, copied)
    )
    run_offsets = arrays.find_run_offsets(entry_indices, sizes[source_starts])
    entry_indices = entry_indices[run_offsets[:-1]]
    entries = {
        "shingle": shingles[entry_indices],
        "its_place": positions[entry_indices],
        "its_size": sizes[source_starts[run_offsets[:-1]]],
        "its_max_size": arrays.reduce_segments(max_sizes, run_offsets, np.maximum),
    }
    return {
        "probes": arrays.build_struct_lists(
            row_ids[probe_indices], len(lists), **probes
        ),
        "entries": arrays.build_struct_lists(
            row_ids[entry_indices], len(lists), **entries
        ),
    }


def _select_prefix_shingles(
    passages: SubstringDedupConfig,
    shingles: np.ndarray,
    sizes: np.ndarray,
    least_sizes: np.ndarray,
    holders: np.ndarray,
    firsts: np.ndarray,
) -> np.ndarray:
    """Select each shingle that could be the rarest one shared by a passage at ``firsts`` and a similar passage.

    A passage's shingles are ranked by frequency (``holders``). Another passage that lacks every shingle before a
    given rank shares at most the remaining ones, so it is similar only if its own set is small enough. Returns the
    shingle index, passage start and that maximum set size, sorted by shingle index and then by passage set size.
    """
    width = passages.shingles
    threshold = passages.similarity * (1 - 1e-9)
    shared_cumsum = arrays.lengths_to_offsets(holders > 0)
    firsts = firsts[
        shared_cumsum[firsts + width] - shared_cumsum[firsts]
        >= threshold * sizes[firsts]
    ]
    frequency_order = np.lexsort((shingles, holders))
    ranks = np.empty(len(shingles), np.int64)
    ranks[frequency_order] = np.arange(len(shingles))
    prefixes = [np.zeros((3, 0), np.int64)]
    for offset in range(0, len(firsts), _PASSAGES_AT_ONCE):
        starts = firsts[offset : offset + _PASSAGES_AT_ONCE]
        ranked = frequency_order[np.sort(ranks[starts[:, None] + np.arange(width)])]
        is_distinct = np.ones(ranked.shape, bool)
        is_distinct[:, 1:] = np.diff(shingles[ranked]) != 0
        remaining = sizes[starts, None] + 1 - is_distinct.cumsum(axis=1)
        max_sizes = (
            (remaining / threshold).astype(np.int64) + remaining - sizes[starts, None]
        )
        in_prefix = (holders[ranked] > 0) & (
            max_sizes >= np.maximum(remaining, least_sizes[ranked])
        )
        prefixes.append(
            np.array(
                [
                    ranked[in_prefix],
                    np.repeat(starts, in_prefix.sum(axis=1)),
                    max_sizes[in_prefix].clip(max=width),
                ]
            )
        )
    prefixes = np.concatenate(prefixes, axis=1)
    return prefixes[
        :, np.argsort(prefixes[0] * (width + 1) + sizes[prefixes[1]], kind="stable")
    ]


def _verify_pairs(
    pairs: DataFrame, words: DataFrame, passages: SubstringDedupConfig
) -> DataFrame:
    """Return, per document ``key``, the ``runs`` of passages that are similar to a source's, and their ``spans``."""

    def compare_excerpts(
        word_lists: pa.Array, excerpts: pa.Array, firsts: pa.Array
    ) -> dict:
        query_words = word_lists.flatten().to_numpy().astype(np.uint64)
        offsets = arrays.lengths_to_offsets(arrays.list_lengths(word_lists))
        (starts, ends, sources, lows, highs), _ = _find_similar_spans(
            passages, query_words, offsets, excerpts
        )
        row_ids = np.searchsorted(offsets, starts, "right") - 1
        shifts = firsts.to_numpy()[row_ids] - offsets[row_ids]
        spans = {"start": starts + shifts, "end": ends + shifts, "source_id": sources}
        return {
            "found": arrays.build_struct_lists(
                row_ids, len(firsts), **spans, low=lows + shifts, high=highs + shifts
            )
        }

    # Also compare a query passage's neighbours, since they determine whether its run is long enough to remove.
    ranges = pairs.groupBy("key", "source", F.expr("its_place - place AS shift")).agg(
        (F.min("first") - passages.shingles).alias("first"),
        (F.max("last") + passages.shingles + passages.words).alias("end"),
    )
    ranges = ranges.withColumn("first", F.expr("greatest(first, -shift, 0)"))
    excerpts_expr = "array(struct(source, 0 AS first, slice(words, first + shift + 1, end - first) AS words)) AS excerpts"
    aligned = ranges.join(
        words.filter("is_source")
        .selectExpr("key.doc AS source", "words")
        .hint("merge"),
        "source",
    )
    aligned = aligned.selectExpr("key", "first", "end", excerpts_expr).join(
        words.filter("asks").hint("merge"), "key"
    )
    schema = "found array<struct<start: long, end: long, source_id: long, low: int, high: int>>"
    aligned = aligned.withColumn(
        "words", F.expr("slice(words, first + 1, end - first)")
    )
    compared = with_computed_columns(
        aligned, compare_excerpts, schema, ["words", "excerpts", "first"]
    )
    matches = compared.select("key", F.inline("found")).groupBy(
        "key", "start", "end", "low", "high"
    )
    matches = matches.agg(F.min("source_id").alias("source_id"))
    matches = matches.groupBy("key").agg(
        F.expr("collect_set(struct(start, end, source_id)) AS spans"),
        F.expr("collect_set(struct(low AS start, high AS end, source_id)) AS parts"),
    )
    return with_computed_columns(
        matches,
        lambda parts: {"runs": _merge_spans(parts)["spans"]},
        f"runs {_SPANS}",
        ["parts"],
    ).drop("parts")


def _merge_spans(spans: pa.Array) -> dict:
    """Merge overlapping or adjacent spans, keeping the lowest source id among those that start first."""
    starts, ends, sources = arrays.flatten_list_fields(
        spans, "start", "end", "source_id"
    )
    row_ids = arrays.lengths_to_segment_ids(arrays.list_lengths(spans))
    source_order = np.argsort(sources, kind="stable")
    indices, ends = arrays.merge_intervals(
        starts[source_order], ends[source_order], row_ids[source_order]
    )
    indices = source_order[indices]
    merged = {"start": starts[indices], "end": ends, "source_id": sources[indices]}
    return {"spans": arrays.build_struct_lists(row_ids[indices], len(spans), **merged)}


def _remove_spans(texts: pa.Array, spans: pa.Array) -> dict:
    """Remove the merged spans and their trailing whitespace from each text."""
    starts, ends, sources = arrays.flatten_list_fields(
        spans, "start", "end", "source_id"
    )
    row_ids = arrays.lengths_to_segment_ids(arrays.list_lengths(spans))
    words = Words.of(texts)
    word_starts = np.append(words.starts, len(words.data))
    text_ends = words.byte_offsets[1:] - 1
    byte_starts = word_starts[words.offsets[row_ids] + starts]
    byte_ends = np.minimum(
        word_starts[words.offsets[row_ids] + ends], text_ends[row_ids]
    )
    span_offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
    deduplicated_texts = [None] * len(texts)
    for row in np.flatnonzero(np.diff(span_offsets)):
        row_spans = slice(span_offsets[row], span_offsets[row + 1])
        retained_ranges = zip(
            [words.byte_offsets[row], *byte_ends[row_spans]],
            [*byte_starts[row_spans], text_ends[row]],
        )
        deduplicated_texts[row] = b"".join(
            words.data[start:end] for start, end in retained_ranges
        )
    return {
        "repeats": arrays.build_struct_lists(
            row_ids, len(texts), start=starts, end=ends, source_id=sources
        ),
        "n_repeated_words": arrays.reduce_segments(ends - starts, span_offsets),
        "cut_text": pa.array(deduplicated_texts, pa.binary()),
    }
