"""Deduplicate repeated passages using Aho-Corasick automata.

An automaton over every window of the corpus would be far larger than the corpus itself, so
candidate passages are first narrowed down by hashing:

1. Each window is represented by its *anchor* (its minimizer), the smallest hash among its word
   n-grams. Adjacent windows usually share an anchor, so few rows are shuffled, and equal windows
   always share one.
2. Windows with a repeated anchor are hashed in full and paired with an earlier window that has the
   same hash. Consecutive pairs form a passage, whose words are fetched from the earlier document.
3. Passages are sharded by the documents that may contain them. Each shard is compiled into an
   automaton, and every document is streamed through the automata of its own block.

Only exact, word-for-word automaton matches are removed. Steps 1 and 2 aggregate by hash, with
map-side partial aggregation, and join the result back. Spark can split that join when it is
skewed, so a passage that appears in most documents does not overload a single task.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    floor,
    row_number,
    sort_array,
    struct,
)

from caregrid.llm import blocks
from caregrid.llm.corpus import (
    join_derived,
    deduplicate_documents,
    coalesce_for_write,
    texts,
)
from caregrid.operators.joins import lookup
from caregrid.operators.lineage import store

WINDOW_WORDS = 20

# (document id, word index); tuple ordering matches corpus order.
WordPosition = tuple[int, int]

_WORD_HASH_CONFIG = blocks.build_translation_table(fold_case=False)
_ANCHOR_WORDS = 8
# Size limits: windows per passage (longer ones are split into overlapping chunks) and approximate
# bytes of text per automaton.
_PASSAGE_WINDOWS = 512
_AUTOMATON_BYTES = 2**19


def remove_repeated_passages(docs: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """Apply :func:`deduplicate_documents`, then remove passages that also occur earlier.

    A word is removed if it lies in a window of ``width`` words that also starts in a document with
    a smaller id, or earlier in the same document, so the first occurrence is kept. Words are
    compared exactly, and always against the original input. The result has ``doc_id``,
    ``n_words``, ``n_removed``, the ``removed`` ranges of word indices (end exclusive), and
    ``text``, the remaining words joined by single spaces. A null text has no words, and a text
    shorter than ``width`` keeps all of its words.
    """
    docs = deduplicate_documents(texts(docs))
    candidates = join_derived(
        docs, _find_candidate_segments(docs, width), "doc_id", "inner"
    )
    repeats = store(_find_repeats(candidates, width), "repeats")

    join_keys = ["origin_doc", "origin_start", "length"]
    with_words = lookup(
        repeats, _extract_passage_texts(docs, repeats), join_keys, "inner"
    )
    passage = struct("words", "origin_doc", "origin_start")
    doc_passages = with_words.groupBy("doc_id").agg(
        collect_list(passage).alias("passages")
    )
    schema = (
        "doc_id long, n_words long, n_removed long, "
        "removed array<struct<start: int, end: int>>, text string"
    )
    return blocks.map_blocks(
        join_derived(docs, doc_passages, "doc_id"), _remove_passages, schema
    )


def _find_candidate_segments(docs: DataFrame, width: int) -> DataFrame:
    """Return each document's ``stretches`` (``start``, ``n_windows``) with repeated anchors."""
    anchor_words = min(_ANCHOR_WORDS, width)

    def find_anchor_runs(block: pa.Table) -> blocks.Columns:
        words = blocks.hash_words(
            blocks.to_utf8_bytes(block["text"]), _WORD_HASH_CONFIG
        )
        ngram_hashes = blocks.rolling_hashes(words.hashes, anchor_words)
        row_idx, first_word = words.windows(width)
        anchors = blocks.sliding_min(ngram_hashes, width - anchor_words + 1)[first_word]
        # A run also ends when its anchor leaves the window, even if an equal n-gram replaces it.
        is_run_end = (np.diff(anchors) != 0) | (np.diff(row_idx) != 0)
        is_run_end |= (ngram_hashes[first_word] == anchors)[:-1]
        run_starts = np.flatnonzero(np.concatenate([[len(anchors) > 0], is_run_end]))

        return {
            "key": anchors[run_starts].view(np.int64),
            "doc_id": block["doc_id"].to_numpy()[row_idx[run_starts]],
            "start": first_word[run_starts] - words.bounds[row_idx[run_starts]],
            "n_windows": np.diff(run_starts, append=len(anchors)),
        }

    runs = blocks.map_blocks(
        docs, find_anchor_runs, "key long, doc_id long, start int, n_windows int"
    )
    runs = lookup(runs, _find_duplicate_keys(runs), "key", "left_semi")

    cumulative_windows = F.sum("n_windows").over(
        Window.partitionBy("doc_id").orderBy("start")
    )
    n_skipped = (col("start") + col("n_windows") - cumulative_windows).alias("skipped")
    adjacent_runs = runs.select("doc_id", "start", "n_windows", n_skipped).groupBy(
        "doc_id", "skipped"
    )
    merged = adjacent_runs.agg(
        F.min("start").alias("start"), F.sum("n_windows").alias("n_windows")
    )
    segments = sort_array(collect_list(struct("start", "n_windows")))
    return merged.groupBy("doc_id").agg(segments.alias("stretches"))


def _find_duplicate_keys(rows: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each ``key`` that occurs in more than one row, with any requested aggregates."""
    key_counts = rows.groupBy("key").agg(count("*").alias("n_rows"), *aggregates)
    return store(
        coalesce_for_write(key_counts.filter("n_rows > 1").drop("n_rows")), "recurring"
    )


def _find_repeats(candidates: DataFrame, width: int) -> DataFrame:
    """Return ``doc_id`` with the origin and ``length`` of each earlier passage matched by hash."""

    def hash_windows(block: pa.Table) -> blocks.Columns:
        words = blocks.hash_words(
            blocks.to_utf8_bytes(block["text"]), _WORD_HASH_CONFIG
        )
        segments = block["stretches"].combine_chunks()
        segment_starts, n_windows = (
            field.to_numpy() for field in segments.flatten().flatten()
        )
        row_idx = np.repeat(segments.value_parent_indices().to_numpy(), n_windows)
        doc_ids = block["doc_id"].to_numpy()[row_idx]
        starts = blocks.concat_ranges(segment_starts, n_windows)

        hashes = blocks.rolling_hashes(words.hashes, width)[
            words.bounds[row_idx] + starts
        ]
        return {"key": hashes.view(np.int64), "doc_id": doc_ids, "start": starts}

    windows = blocks.map_blocks(
        candidates, hash_windows, "key long, doc_id long, start int"
    )
    position = struct(
        col("doc_id").alias("origin_doc"), col("start").alias("origin_start")
    )
    windows = lookup(
        windows,
        _find_duplicate_keys(windows, F.min(position).alias("origin")),
        "key",
        "inner",
    )
    is_repeat = (col("doc_id") != col("origin_doc")) | (
        col("start") != col("origin_start")
    )
    repeated_windows = store(
        windows.select("doc_id", "start", "origin.*").filter(is_repeat), "later-windows"
    )

    shift = col("start") - col("origin_start")
    window_spec = Window.partitionBy("doc_id").orderBy("origin_doc", shift, "start")
    with_run_id = repeated_windows.withColumn(
        "chain", col("start") - row_number().over(window_spec)
    )
    chunk_id = floor(col("origin_start") / _PASSAGE_WINDOWS)
    passages = with_run_id.groupBy(
        "doc_id", "origin_doc", shift, "chain", chunk_id
    ).agg(
        F.min("origin_start").alias("origin_start"),
        (count("*") + width - 1).alias("length"),
    )
    return passages.select("doc_id", "origin_doc", "origin_start", "length").distinct()


def _extract_passage_texts(docs: DataFrame, repeats: DataFrame) -> DataFrame:
    """Return the ``words`` of each distinct passage, space-separated and space-padded."""

    def extract_passages(block: pa.Table) -> pa.Table:
        passages = []
        for text, requested in zip(
            blocks.to_utf8_bytes(block["text"]), block["wanted"].to_pylist()
        ):
            words = text.split()
            for passage in requested:
                passage_words = words[
                    passage["origin_start"] : passage["origin_start"]
                    + passage["length"]
                ]
                passages.append(
                    {**passage, "words": b" ".join([b"", *passage_words, b""])}
                )
        return pa.Table.from_pylist(passages)

    passage = struct("origin_doc", "origin_start", "length")
    by_origin = repeats.groupBy(col("origin_doc").alias("doc_id"))
    origin_docs = join_derived(
        docs, by_origin.agg(collect_set(passage).alias("wanted")), "doc_id", "inner"
    )
    schema = "origin_doc long, origin_start int, length long, words binary"
    return blocks.map_blocks(origin_docs, extract_passages, schema)


def _remove_passages(block: pa.Table) -> blocks.Columns:
    origins: dict[bytes, WordPosition] = {}
    for passage in pc.list_flatten(block["passages"]).to_pylist():
        position = passage["origin_doc"], passage["origin_start"]
        origins[passage["words"]] = min(
            position, origins.get(passage["words"], position)
        )

    doc_words = [text.split() for text in blocks.to_utf8_bytes(block["text"])]
    padded_texts = [b" ".join([b"", *words, b""]) for words in doc_words]
    removed = [[] for _ in doc_words]
    for automaton in _build_automata(origins):
        for doc_id, padded_text, ranges in zip(
            block["doc_id"].to_pylist(), padded_texts, removed
        ):
            matches = _find_later_occurrences(automaton, doc_id, padded_text)
            ranges[:] = blocks.merged_ranges([*ranges, *matches])

    def join_remaining_words(
        words: list[bytes], ranges: list[tuple[int, int]]
    ) -> bytes:
        return b" ".join(map(b" ".join, blocks.slices_outside_ranges(words, ranges)))

    return {
        "doc_id": block["doc_id"],
        "n_words": [len(words) for words in doc_words],
        "n_removed": [sum(end - start for start, end in ranges) for ranges in removed],
        "removed": removed,
        "text": list(map(join_remaining_words, doc_words, removed)),
    }


def _build_automata(
    origins: Mapping[bytes, WordPosition],
) -> Iterator[ahocorasick.Automaton]:
    """Yield bounded-size automata. Bytes are decoded as Latin-1 so offsets are byte offsets."""
    passages = list(origins)
    while passages:
        automaton = ahocorasick.Automaton()
        remaining_bytes = _AUTOMATON_BYTES
        while passages and remaining_bytes > 0:
            words = passages.pop()
            automaton.add_word(
                words.decode("latin-1"), (words.count(b" ") - 1, origins[words])
            )
            remaining_bytes -= len(words)
        automaton.make_automaton()
        yield automaton


def _find_later_occurrences(
    automaton: ahocorasick.Automaton, doc_id: int, padded_text: bytes
) -> Iterator[tuple[int, int]]:
    scan_offset = end = 0
    for last_space, (length, origin) in automaton.iter(padded_text.decode("latin-1")):
        end += padded_text.count(b" ", scan_offset, last_space)
        scan_offset = last_space
        if (doc_id, end - length) > origin:
            yield end - length, end
