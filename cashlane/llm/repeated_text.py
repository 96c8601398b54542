"""Remove passages that earlier documents hold already: every repeated string of a given length, and no other.

The suffixes of all texts are ordered only as far as such a string reaches, by
passes from the most significant digit down, and a suffix leaves as soon as no
other document shares its digits. What is still together after the last pass are
exactly the repeated strings ("windows").

The first digit must cost little, as every position of the corpus has a suffix.
It is the smallest hash among the 16-byte pieces of the window. Neighbouring
windows mostly share it, so one row stands for a whole run of them, and equal
windows always agree in it. Later digits are fingerprints of 17 bytes each; they
are compared only in runs whose first digit occurs in two documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cashlane.llm.textbytes import SpanHasher, bounded, durable, mix, utf8

WINDOW_BYTES = 50
_PIECE = 16
_DIGIT = 17
_FIRST_BITS = np.uint64(0xFFFFFFFFFFFF0000)  # enough to tell most first digits apart, and zeros compress
#: Bytes of text gathered before a task orders the windows of some first digits.
_BATCH_BYTES = 1 << 20
_STEP = np.uint64(0x9E3779B97F4A7C15)


def first_digits(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one first digit: digit, text index, first and last window start."""
    count = len(data) - width + 1
    if count < 1:
        return (np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    least, covered, wanted = SpanHasher(data).windows(_PIECE) & _FIRST_BITS, 1, width - _PIECE + 1
    while covered < wanted:  # the minimum over twice as many pieces, then over the rest
        step = min(covered, wanted - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    owners = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:count]
    inside = np.arange(count) + width <= offsets[owners + 1]
    starts = np.flatnonzero(inside & np.r_[True, (least[1:] != least[:-1]) | (owners[1:] != owners[:-1])])
    ends = np.flatnonzero(inside & np.r_[(least[1:] != least[:-1]) | ~inside[1:], True])
    return least[starts], owners[starts], starts, ends


def repeated_windows(data: np.ndarray, starts: np.ndarray, labels: np.ndarray, docs: np.ndarray, width: int) -> np.ndarray:
    """Which windows also start in a smaller document, among windows that share a label."""
    alive = np.arange(len(starts))
    hasher = SpanHasher(data)
    groups = np.zeros(0, np.int64)
    for digit in range(0, width, _DIGIT):
        at = starts[alive]
        labels = mix(labels * _STEP + hasher.spans(at + digit, at + min(digit + _DIGIT, width)))
        order = np.argsort(labels, kind="stable")
        alive, labels = alive[order], labels[order]
        new = np.r_[True, labels[1:] != labels[:-1]] if len(labels) else np.zeros(0, bool)
        together = ~(new & np.r_[new[1:], True]) if len(labels) else new
        alive, labels, groups = alive[together], labels[together], np.flatnonzero(new[together])
    repeated = np.zeros(len(starts), bool)
    if len(alive):
        smallest = np.minimum.reduceat(docs[alive], groups)
        repeated[alive] = docs[alive] > np.repeat(smallest, np.diff(np.r_[groups, len(alive)]))
    return repeated


def _digit_rows(width: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row per document and first digit. From a digit's third document of a slice on, it is known to be shared."""
        for batch in bounded(batches, 1):
            batch = batch.filter(batch.column(0).is_valid())
            if not batch.num_rows:
                continue
            ids = batch.column(0).to_numpy()
            digits, owners, _, _ = first_digits(*utf8(batch.column(1)), width)
            docs = ids[owners]  # rows that repeat an id are one document
            order = np.lexsort((docs, digits))
            digits, docs = digits[order], docs[order]
            once = np.r_[True, (digits[1:] != digits[:-1]) | (docs[1:] != docs[:-1])][:len(digits)]
            digits, docs = digits[once], docs[once]
            third = np.r_[False, False, digits[2:] == digits[:-2]][:len(digits)]
            order = np.argsort(docs, kind="stable")  # rows of one document side by side compress better
            digits, docs, third = digits[order], docs[order], third[order]
            yield pa.RecordBatch.from_arrays(
                [pa.array(digits.view(np.int64)), pa.array(docs), pa.array(np.where(third, docs, -1), pa.int64(), mask=~third)],
                ["digit", "doc_id", "known"])
    return rows


def _run_rows(width: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The text of every run with a shared first digit, or only its place if a smaller document of the slice has the same run."""
        for batch in bounded(batches, 1):
            batch = batch.filter(batch.column(2).is_valid())
            if not batch.num_rows:
                continue
            batch = batch.take(pa.array(np.argsort(batch.column(0).to_numpy(), kind="stable")))
            ids = batch.column(0).to_numpy()
            data, offsets = utf8(batch.column(1))
            digits, owners, starts, ends = first_digits(data, offsets, width)
            lists = batch.column(2)
            shared = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy())).astype(np.uint64)
            keys = (shared << np.uint64(31)) | lists.flatten().to_numpy().astype(np.uint64)
            used = np.isin((owners.astype(np.uint64) << np.uint64(31)) | (digits >> np.uint64(33)), keys)
            digits, owners, starts, ends = digits[used], owners[used], starts[used], ends[used]
            text, seen, runs = data.tobytes(), {}, []
            for owner, start, end in zip(owners.tolist(), starts.tolist(), ends.tolist()):
                run = text[start:end + width]
                runs.append(None if ids[seen.setdefault(run, owner)] < ids[owner] else run)
            begin = starts - offsets[owners]
            yield pa.RecordBatch.from_arrays(
                [pa.array(digits.view(np.int64)), pa.array(ids[owners]), pa.array(begin),
                 pa.array(begin + ends - starts + width, mask=np.array([run is not None for run in runs], bool)),
                 pa.array(runs, pa.binary())], ["digit", "doc_id", "start", "stop", "run"])
    return rows


def _settle(rows: list[tuple], width: int) -> Iterator[tuple[int, int, int]]:
    """doc_id, start and stop of what the windows of complete first digits show to be repeated."""
    lengths = np.array([len(run) - width + 1 for *_, run in rows])
    runs = np.repeat(np.arange(len(rows)), lengths)
    places = np.arange(len(runs)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    begins = np.cumsum(lengths + width - 1) - (lengths + width - 1)
    labels = np.array([digit for digit, *_ in rows], np.int64).view(np.uint64)
    docs = np.array([doc for _, doc, _, _ in rows], np.int64)
    found = repeated_windows(np.frombuffer(b"".join(run for *_, run in rows), np.uint8), begins[runs] + places, labels[runs], docs[runs], width)
    edges = np.r_[True, (runs[1:] != runs[:-1])]
    first = np.flatnonzero(found & (edges | np.r_[True, ~found[:-1]]))
    last = np.flatnonzero(found & (np.r_[edges[1:], True] | np.r_[~found[1:], True]))
    for a, b in zip(first.tolist(), last.tolist()):
        _, doc, start, _ = rows[runs[a]]
        yield doc, start + int(places[a]), start + int(places[b]) + width


def _repeated_rows(width: int):
    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Repeated stretches, from runs sorted by first digit and document."""
        waiting, size, digit, seen = [], 0, None, {}
        for batch in batches:
            found = []
            columns = [batch.column(i).to_pylist() for i in range(5)]
            for own_digit, doc, start, stop, run in zip(*columns):
                if run is None:
                    found.append((doc, start, stop))
                    continue
                if own_digit != digit:
                    digit, seen = own_digit, {}
                    if size > _BATCH_BYTES:
                        found += _settle(waiting, width)
                        waiting, size = [], 0
                if seen.setdefault(run, doc) < doc:  # the whole run stands in a smaller document
                    found.append((doc, start, start + len(run)))
                else:
                    waiting.append((own_digit, doc, start, run))
                    size += len(run)
            yield _stretches(found)
        if waiting:
            yield _stretches(list(_settle(waiting, width)))
    return rows


def _stretches(found: list[tuple[int, int, int]]) -> pa.RecordBatch:
    columns = zip(*found) if found else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "stop"])


def _whole(data: bytes, edge: int, step: int) -> int:
    """The nearest edge of a character from ``edge`` on in the direction of ``step``."""
    while 0 < edge < len(data) and data[edge] & 0xC0 == 0x80:
        edge += step
    return edge


def _cut(batches: Iterable[pa.RecordBatch], whole_characters: bool) -> Iterator[pa.RecordBatch]:
    """Join overlapping and touching stretches of each text and take them out; a copy is one stretch."""
    for batch in bounded(batches, 1):
        sizes, removed, spans, kept = [], [], [], []
        for text, is_copy, stretches in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
            data = (text or "").encode()
            own: list[dict] = [{"start": 0, "stop": len(data)}] if is_copy else []
            for piece in sorted(stretches or (), key=lambda s: s["start"]):
                if whole_characters:
                    piece = {"start": _whole(data, piece["start"], -1), "stop": _whole(data, piece["stop"], 1)}
                if own and piece["start"] <= own[-1]["stop"]:
                    own[-1]["stop"] = max(own[-1]["stop"], piece["stop"])
                else:
                    own.append(dict(piece))
            edges = [0, *(edge for span in own for edge in (span["start"], span["stop"])), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            sizes.append(len(data))
            removed.append(len(data) - len(kept[-1]))
            spans.append(own)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "spans", "kept"])


def _later_copies(texts: DataFrame, width: int) -> DataFrame:
    """Documents whose whole text a smaller document has: all their windows are repeated, so none needs ordering."""
    digests = durable(texts.filter(f"doc_id IS NOT NULL AND octet_length(text) >= {width}")
                      .select("doc_id", F.sha2(F.col("text").cast("binary"), 256).alias("digest")))
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).filter("first < last")
    return digests.join(first, "digest").filter("doc_id > first").select("doc_id", F.lit(True).alias("is_copy")).distinct()


def cut_repeated(docs: DataFrame, width: int = WINDOW_BYTES, id_column: str = "doc_id", text_column: str = "text",
                 whole_characters: bool = False) -> DataFrame:
    """Per row: doc_id, n_bytes, n_removed, spans (start, stop of removed runs) and kept (the UTF-8 bytes that stay).

    A byte goes if some string of ``width`` bytes around it also starts in a
    document with a smaller id. All texts are judged as given, not as cut. Null
    text counts as empty. Rows without an id are left whole and cut nothing;
    rows that repeat an id are one document. ``width`` must be 16 at least. With
    ``whole_characters``, a character that loses some bytes loses all, so what
    stays is text.
    """
    if width < _PIECE:
        raise ValueError(f"width must be at least {_PIECE}, not {width}")
    texts = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    # All joins below keep all texts, so Spark shuffles the texts once and reads that shuffle each time.
    marked = texts.join(_later_copies(texts, width), "doc_id", "left")
    own = marked.filter("is_copy IS NULL").select("doc_id", "text")
    digits = own.mapInArrow(_digit_rows(width), "digit long, doc_id long, known long")
    group = Window.partitionBy("digit", "known")
    shared = (digits.withColumn("low", F.min("doc_id").over(group)).withColumn("high", F.max("doc_id").over(group))
              .filter("known IS NOT NULL OR low < high").groupBy("doc_id").agg(F.collect_list(F.shiftrightunsigned("digit", 33).cast("int")).alias("digits")))  # 31 bits tell a text's digits apart
    runs = own.join(shared, "doc_id", "left").mapInArrow(
        _run_rows(width), "digit long, doc_id long, start long, stop long, run binary")
    settled = F.when(F.col("run").isNull(), F.col("doc_id"))  # nothing left to compare: any task will do
    repeated = (runs.repartition("digit", settled).sortWithinPartitions("digit", "doc_id")
                .mapInArrow(_repeated_rows(width), "doc_id long, start long, stop long")
                .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("stretches")))
    return marked.join(repeated, "doc_id", "left").select("doc_id", "text", "is_copy", "stretches").mapInArrow(
        lambda batches: _cut(batches, whole_characters), "doc_id long, n_bytes long, n_removed long, spans array<struct<start: long, stop: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, path: str) -> DataFrame:
    """How much of each document repeats documents with smaller ids, and a digest of what stays."""
    return cut_repeated(spark.read.parquet(f"{path}/documents.parquet")).select(
        "doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
