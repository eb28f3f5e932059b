"""Repeated runs of lines, by prefix doubling over line sequences.

Each document is a sequence of line ids. As in building a suffix array by prefix
doubling, stretches of 1, 2, 4, ... lines are named by two names of the level before,
and any stretch by the two names that cover it. Suffixes stand together in an interval
of the suffix array when they have a prefix in common; here the prefix that counts is
the shortest with enough words, so an interval is all suffixes with that prefix. Its
first suffix in document order is the original, and the others begin later copies of
that very stretch. The same from the end of a run backwards finds its last lines, and
the copies together cover every maximal repeated run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm.storage import rows_of, stored
from fleetlens.llm.texts import mix, text_chunks, word_hashes
from fleetlens.operators.order import join_groups
from fleetlens.sources.tables import read_table

_ODD = np.uint64(0x9E3779B97F4A7C15)
_LINES = "row long, doc long, lines array<long>, words array<int>, text string"


def _line_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The lines of each text as hashes of their words, with word counts."""
    for batch in batches:
        for first, last, data, offsets in text_chunks(batch.column(2)):
            breaks = np.flatnonzero(data == 10)
            cuts = np.sort(np.concatenate([offsets, breaks + 1]))
            hashes, bounds = word_hashes(data, cuts)
            sizes = np.diff(bounds)
            place = np.arange(len(hashes)) - np.repeat(bounds[:-1], sizes)
            sums = np.zeros(len(hashes) + 1, np.uint64)
            np.cumsum(hashes * (mix(place.astype(np.uint64)) | np.uint64(1)), out=sums[1:])
            names = mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64))
            own = np.diff(np.searchsorted(breaks, offsets)) + 1
            ends = pa.array(np.concatenate([[0], np.cumsum(own)]), pa.int32())
            rows = slice(first, last)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[rows], batch.column(1)[rows],
                 pa.ListArray.from_arrays(ends, pa.array(names.view(np.int64))),
                 pa.ListArray.from_arrays(ends, pa.array(sizes.astype(np.int32))),
                 batch.column(2)[rows]],
                ["row", "doc", "lines", "words", "text"])


def repeatable_stretches(words: np.ndarray, bounds: np.ndarray,
                         least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First line and length of the shortest stretches of ``least_words`` words.

    ``words`` are those of each line, and ``bounds`` says where documents begin and
    end. There is a stretch from each line onwards, and one up to each line where it is
    another one. A run of enough words is the union of the stretches inside it.
    """
    total = np.concatenate([[0], np.cumsum(words)])
    lines, sizes = np.arange(len(words)), np.diff(bounds)
    first, last = np.repeat(bounds[:-1], sizes), np.repeat(bounds[1:], sizes)
    ends = np.searchsorted(total, total[:-1] + least_words)
    begins = np.searchsorted(total, total[1:] - least_words, "right") - 1
    onwards, upto = ends <= last, begins >= first
    upto[upto] = ends[begins[upto]] != lines[upto] + 1
    starts = np.concatenate([lines[onwards], begins[upto]])
    return starts, np.concatenate([ends[onwards], lines[upto] + 1]) - starts


def stretch_names(lines: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A name for each stretch of lines, equal for equal lines."""
    found, names, span = np.zeros(len(starts), np.uint64), lines, 1
    while span <= sizes.max(initial=0):
        here = np.flatnonzero((sizes >= span) & (sizes < 2 * span))
        begin, end = starts[here], starts[here] + sizes[here] - span
        found[here] = mix(names[begin] * _ODD + mix(names[end] + sizes[here].astype(np.uint64)))
        names = mix(names[:-span] * _ODD + mix(names[span:] + np.uint64(span)))
        span *= 2
    return found


def _stretches(least_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = batch["lines"].flatten().to_numpy().view(np.uint64)
            sizes = batch["lines"].value_lengths().to_numpy()
            bounds = np.concatenate([[0], np.cumsum(sizes)])
            starts, lengths = repeatable_stretches(
                batch["words"].flatten().to_numpy(), bounds, least_words)
            owner = np.searchsorted(bounds, starts, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch["row"].take(pa.array(owner)), batch["doc"].take(pa.array(owner)),
                 pa.array((starts - bounds[owner]).astype(np.int32)),
                 pa.array(lengths.astype(np.int32)),
                 pa.array(stretch_names(lines, starts, lengths).view(np.int64)),
                 # A second name from other line names: together they are 128 bits wide.
                 pa.array(stretch_names(mix(lines ^ _ODD), starts, lengths).view(np.int64))],
                ["row", "doc", "at", "size", "name", "check"])
    return run


def _cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, copied, counts = [], [], []
        for text, words, stretches in zip(batch["text"], batch["words"], batch["copies"],
                                          strict=True):
            gone = np.zeros(len(words), bool)
            for stretch in stretches.as_py() or []:
                gone[stretch["at"]:stretch["at"] + stretch["size"]] = True
            copied.append(np.flatnonzero(gone))
            counts.append(int(words.values.to_numpy()[gone].sum()) if gone.any() else 0)
            texts.append("\n".join(line for line, copy in zip(
                text.as_py().split("\n"), gone, strict=True) if not copy)
                if gone.any() else text.as_py())
        yield pa.RecordBatch.from_arrays(
            [batch["doc"], batch["words"].value_lengths(), pa.array(copied, pa.list_(pa.int32())),
             pa.array(counts, pa.int64()), pa.array(texts, pa.string())],
            ["doc", "n_lines", "copied", "copied_words", "cleaned"])


def repeated_lines(docs: DataFrame, least_words: int = 50, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_lines``, ``copied`` (positions from
    0 of the lines inside later copies of a run), ``copied_words`` and
    ``cleaned``, the text without those lines.

    A run is one or more whole lines, compared word by word in lower case, with
    ``least_words`` words or more in all. A line goes if it lies in a run that is
    found whole at an earlier place: in a smaller id, or further up in the document.
    So every line that goes has a copy that stays.

    Null and empty texts have one empty line and stay as they are. Rows that repeat an
    id are documents of their own; a null id counts as the smallest. Other columns are
    ignored; an empty table gives an empty result.
    """
    lines = stored(docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("doc"),
        F.col(text_col).cast("string").alias("text")).mapInArrow(_line_ids, _LINES), "lines")
    stretches = lines.select("row", "doc", "lines", "words").mapInArrow(
        _stretches(least_words), "row long, doc long, at int, size int, name long, check long")
    place = F.struct("doc", "row", "at")
    intervals = stored(stretches.groupBy("name", "check").agg(
        F.min(place).alias("original"), F.count("*").alias("n")).where("n > 1"), "intervals")
    # Most stretches occur once and are left out before anything is joined.
    # Both tables grow with the corpus, so they are merged, never broadcast.
    repeated = join_groups(rows_of(stretches, "name", intervals.select("name")),
                           intervals.hint("merge"),
                           ["name", "check"], "n", lines.count() // 1000)
    copies = repeated.where(place > F.col("original")).groupBy("row").agg(
        F.collect_list(F.struct("at", "size")).alias("copies"))
    return lines.select("row", "doc", "words", "text").join(
        copies.hint("merge"), "row", "left").select(
        "doc", "words", "copies", "text").mapInArrow(
        _cleaned, "doc long, n_lines int, copied array<int>, copied_words long, cleaned string"
    ).withColumnRenamed("doc", id_col)


def document_lines(spark: SparkSession, root: str) -> DataFrame:
    """The stored documents without the lines that repeat a run of another one."""
    return repeated_lines(read_table(spark, root, "documents"))
