"""Words that differ by one letter, and the commoner form that each rare spelling belongs to.

A word is a point: how often it has each letter. One inserted or deleted letter
moves the point by one step, one replaced letter by two, one up and one down. So
all words near another lie in a small box around it, and k-d trees over the
points, one for each word length, find them without comparing all pairs. The
upper levels of each tree deal the words out to tasks; they split on the letters
that halve the words of that length best. Every task then builds the rest of its
branch, searches it, and checks the order of the letters.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil, log2

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cashlane.llm.textbytes import SpanHasher, bounded, durable, utf8

#: Axes of the letter counts. Letters that share one make boxes larger but lose no word; a-z and à-ÿ share none.
AXES = 97
#: Words of about so many are one task's branch of a tree.
BRANCH_WORDS = 16384
#: Words of a leaf, and cells of a comparison that is held at once.
_LEAF_WORDS, _BLOCK_CELLS = 32, 1 << 21
#: Words whose letters are counted at once, and bytes of text whose words are.
_COUNTED_WORDS, _COUNTED_BYTES = 4096, 1 << 20
#: Lengths from here on share their upper splits.
_LONG = 40


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text index of each run of Latin letters (A-Z, a-z, U+00C0 to U+00FF) in UTF-8 bytes."""
    accented = data == 0xC3  # begins exactly the characters U+00C0 to U+00FF
    inside = (((data | 32) >= 97) & ((data | 32) <= 122)) | accented
    inside[1:] |= accented[:-1]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    starts = np.flatnonzero(inside & (breaks[:-1] | np.r_[True, ~inside[:-1]])) if len(data) else np.zeros(0, np.int64)
    ends = np.flatnonzero(inside & (breaks[1:] | np.r_[~inside[1:], True])) + 1 if len(data) else starts
    return starts, ends, np.searchsorted(offsets, starts, side="right") - 1


def take_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The texts in the given spans of UTF-8 bytes."""
    stops = np.r_[0, np.cumsum(ends - starts)]
    places = np.arange(stops[-1]) + np.repeat(starts - stops[:-1], ends - starts)
    return pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(stops.astype(np.int64)), pa.py_buffer(data[places])).cast(pa.string())


def word_counts(texts: DataFrame, text_column: str = "text", min_letters: int = 6, min_count: int = 5) -> DataFrame:
    """word and n, its occurrences in whole texts, for words of enough letters that occur often enough.

    Words are runs of Latin letters with A-Z lower-cased. Null and empty texts have none.
    """

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, 0, _COUNTED_BYTES):
            data, offsets = utf8(batch.column(0))
            data = np.where((data >= 65) & (data <= 90), data | 32, data).astype(np.uint8)
            starts, ends, _ = letter_runs(data, offsets)
            second_bytes = np.r_[0, np.cumsum((data & 0xC0) == 0x80)]
            long = ends - starts - (second_bytes[ends] - second_bytes[starts]) >= min_letters
            starts, ends = starts[long], ends[long]
            _, first, counts = np.unique(SpanHasher(data).spans(starts, ends), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays([take_spans(data, starts[first], ends[first]), pa.array(counts.astype(np.int64))], ["word", "n"])

    return (texts.select(F.col(text_column).cast("string").alias("text")).mapInArrow(rows, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= min_count))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words in a row, and the length of each."""
    words = words.to_pylist()
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32), np.array([len(w) for w in words], np.int64)


def _points(letters: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Letter counts, one row a word; counts over 255 stay there, which can only draw points closer."""
    points, stops = np.empty((len(lengths), AXES), np.uint8), np.r_[0, np.cumsum(lengths)]
    for first in range(0, len(lengths), _COUNTED_WORDS):
        part = lengths[first:first + _COUNTED_WORDS]
        cells = np.repeat(np.arange(len(part)) * AXES, part) + letters[stops[first]:stops[first + len(part)]] % AXES
        points[first:first + len(part)] = np.minimum(np.bincount(cells, minlength=len(part) * AXES), 255).reshape(-1, AXES)
    return points


def _upper_splits(words: DataFrame) -> dict[int, list[tuple[int, int]]]:
    """Per length, the axes and counts at which the upper levels split, best balanced first.

    They come from the number of words with at least one, two or three of a letter:
    a table of at most _LONG x AXES x 4 rows, however many words there are.
    """

    def tally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, lengths = _letters(batch.column(0))
            points, kinds = _points(letters, lengths), np.minimum(lengths, _LONG)
            for kind in np.unique(kinds):
                own = points[kinds == kind]
                counts = np.stack([np.full(AXES, len(own)), *((own >= least).sum(axis=0) for least in (1, 2, 3))])
                least, axis = np.nonzero(counts)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(axis), kind)), pa.array(axis), pa.array(least),
                                                  pa.array(counts[least, axis].astype(np.int64))], ["length", "axis", "least", "n"])

    rows = (words.select("word").mapInArrow(tally, "length long, axis long, least long, n long")
            .groupBy("length", "axis", "least").agg(F.sum("n").alias("n")).collect())
    totals = {r.length: r.n for r in rows if r.least == 0}
    splits = {}
    for length, total in totals.items():
        uneven = sorted((abs(r.n / total - 0.5), r.axis, r.least) for r in rows if r.length == length and r.least)
        best = {axis: least for _, axis, least in reversed(uneven)}  # the best balanced count of each axis
        order = dict.fromkeys(axis for _, axis, _ in uneven)
        splits[length] = [(axis, best[axis]) for axis in order][:max(0, ceil(log2(total / BRANCH_WORDS)))]
    return splits


def _branch(points: np.ndarray, splits: list[tuple[int, int]]) -> np.ndarray:
    """The branch that each point lies in: a bit for every split."""
    branch = np.zeros(len(points), np.int64)
    for bit, (axis, least) in enumerate(splits):
        branch |= (points[:, axis] >= least).astype(np.int64) << bit
    return branch


def _reached(points: np.ndarray, splits: list[tuple[int, int]], may_fall: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Points with branches that one more letter leads to, if it ``may_fall`` also with one less; each branch once."""
    home, anyone = _branch(points, splits), np.ones(len(points), bool)
    rises = [(0, anyone), *((1 << bit, points[:, axis] == least - 1) for bit, (axis, least) in enumerate(splits))]
    falls = [(0, anyone), *((1 << bit, points[:, axis] == least) for bit, (axis, least) in enumerate(splits) if may_fall)]
    for up, can_rise in rises:
        for down, can_fall in falls:
            who = np.flatnonzero(can_rise & can_fall)
            yield who, home[who] ^ up ^ down


def _dealt(words: DataFrame, splits: dict[int, list[tuple[int, int]]]) -> DataFrame:
    """Each word at home in its branch, and as a seeker in all branches that may hold words near it."""

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            letters, lengths = _letters(batch.column(0))
            points = _points(letters, lengths)
            for length in np.unique(lengths):
                own = np.flatnonzero(lengths == length)
                same, longer = splits.get(min(length, _LONG), []), splits.get(min(length + 1, _LONG), [])
                home = np.arange(len(own)), _branch(points[own], same)
                for target, seeks, found in ((length, False, [home]), (length, True, _reached(points[own], same, True)),
                                             (length + 1, True, _reached(points[own], longer, False))):
                    for who, branch in found:
                        if len(who):
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(np.full(len(who), target)), pa.array(branch), pa.array(np.full(len(who), seeks)),
                                 *(batch.column(i).take(pa.array(own[who])) for i in (0, 1))], ["length", "branch", "seeks", "word", "n"])

    return words.select("word", "n").mapInArrow(rows, "length long, branch long, seeks boolean, word string, n long")


def _leaves(points: np.ndarray, seekers: np.ndarray, may_fall: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Leaves of the k-d tree over ``points``, each with the seekers whose small box meets the leaf's."""
    floor, ceiling = np.zeros(AXES, np.int64), np.full(AXES, 255)
    todo = [(np.arange(len(points)), np.arange(len(seekers)), np.zeros(len(seekers), np.int64), np.zeros(len(seekers), np.int64), floor, ceiling)]
    while todo:
        inside, near, up, down, floor, ceiling = todo.pop()
        if not len(near):
            continue
        if len(inside) > _LEAF_WORDS:
            own = points[inside]
            shares = np.stack([(own >= least).mean(axis=0) for least in (1, 2, 3)])
            least, axis = np.unravel_index(np.argmin(np.abs(shares - 0.5)), shares.shape)
            if 0 < shares[least, axis] < 1:
                least, count = least + 1, seekers[near, axis].astype(np.int64)
                high = own[:, axis] >= least
                # Steps up and down that a seeker needs into either half; those for this axis alone change.
                rise = up - np.maximum(0, floor[axis] - count) + np.maximum(0, max(least, floor[axis]) - count)
                fall = down - np.maximum(0, count - ceiling[axis]) + np.maximum(0, count - min(least - 1, ceiling[axis]))
                above, below = rise <= 1, fall <= may_fall[near]
                higher, lower = floor.copy(), ceiling.copy()
                higher[axis], lower[axis] = max(least, floor[axis]), min(least - 1, ceiling[axis])
                todo.append((inside[high], near[above], rise[above], down[above], higher, ceiling))
                todo.append((inside[~high], near[below], up[below], fall[below], floor, lower))
                continue
        yield inside, near


def _marks(points: np.ndarray) -> np.ndarray:
    """A bit for every axis (two may share one) that tells whether its count is odd: near words differ in two at most."""
    bits = np.uint64(1) << (np.arange(AXES, dtype=np.uint64) % np.uint64(64))
    return np.bitwise_xor.reduce(np.where(points & 1, bits, np.uint64(0)), axis=1)


def _one_edit(seekers: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by exactly one replaced letter or, where ``words`` are longer, one inserted."""
    if seekers.shape[1] == words.shape[1]:
        return (seekers != words).sum(axis=1) == 1
    size = seekers.shape[1]
    ahead = np.logical_and.accumulate(seekers == words[:, :-1], axis=1).sum(axis=1)
    behind = np.logical_and.accumulate((seekers == words[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return ahead + behind >= size


def _search(table: pa.Table) -> pa.Table:
    """Near words found in one branch: per word their number and the commonest, ties to the smallest."""
    words, counts = table.column("word").combine_chunks(), table.column("n").to_numpy()
    seeks = table.column("seeks").to_numpy()
    size = table.column("length")[0].as_py()
    letters, lengths = _letters(words)
    points, starts = _points(letters, lengths), np.cumsum(lengths) - lengths
    homes, pairs = np.flatnonzero(~seeks), []
    marks = _marks(points)
    for shorter in (0, 1):
        asking = np.flatnonzero(seeks & (lengths == size - shorter))
        if not len(homes) or not len(asking):
            continue
        for inside, near in _leaves(points[homes], points[asking], np.full(len(asking), 1 - shorter)):
            inside, near = homes[inside], asking[near]
            step = max(1, _BLOCK_CELLS // len(inside))
            for first in range(0, len(near), step):
                block = near[first:first + step]
                one, other = np.nonzero(np.bitwise_count(marks[block][:, None] ^ marks[inside]) <= 2 - shorter)
                one, other = block[one], inside[other]
                rows = max(1, _BLOCK_CELLS // size)
                for part in range(0, len(one), rows):
                    a, b = one[part:part + rows], other[part:part + rows]
                    same = _one_edit(letters[starts[a][:, None] + np.arange(size - shorter)], letters[starts[b][:, None] + np.arange(size)])
                    pairs.append((a[same], b[same]))
                    if shorter:  # the longer word is near the shorter one too, and doesn't seek it
                        pairs.append((b[same], a[same]))
    who, near = (np.concatenate(side) for side in zip(*pairs)) if pairs else (np.zeros(0, np.int64),) * 2
    place = np.empty(len(words), np.int64)
    place[pc.sort_indices(words).to_numpy()] = np.arange(len(words))
    order = np.lexsort((place[near], -counts[near], who))
    who, near = who[order], near[order]
    first = np.flatnonzero(np.r_[True, np.diff(who) != 0]) if len(who) else who
    return pa.table({"word": words.take(pa.array(who[first])), "n_near": pa.array(np.diff(np.r_[first, len(who)]).astype(np.int64)),
                     "form": words.take(pa.array(near[first])), "form_n": pa.array(counts[near[first]])})


def near_words(words: DataFrame) -> DataFrame:
    """Per word of ``words`` (word, n) with words one edit away: word, n_near, and the commonest of them with its n."""
    splits = _upper_splits(words)
    # A branch is much work on little data, so each gets a task of its own.
    dealt = _dealt(words, splits).repartition(max(1, sum(2 ** len(s) for s in splits.values())), "length", "branch")
    found = (dealt.groupBy("length", "branch")
             .applyInArrow(_search, "word string, n_near long, form string, form_n long"))
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n"))


def spelling_groups(words: DataFrame, times: int = 5) -> DataFrame:
    """Per row of ``words`` (word, n): word, form, root, n, n_near, form_n.

    ``form`` is the commonest word one edit away (ties: the smallest), if it occurs
    at least ``times`` as often, else null; ``root`` follows forms to the last one and is
    the word itself where there is none. ``words`` holds each word once, none null or
    empty. An empty table gives no rows. ``times`` must be over 1, so that forms
    never lead in a circle.
    """
    if times <= 1:
        raise ValueError(f"times must be over 1, not {times}")
    words = durable(words.select("word", "n"))
    near = durable(words.join(near_words(words), "word", "left"))
    common = F.col("form_n") >= times * F.col("n")
    forms = near.filter(common).select("word", F.col("form").alias("root"))
    # Each turn doubles the way that every word has gone, so a few turns end all ways.
    while True:
        onward = forms.withColumnRenamed("root", "next").withColumnRenamed("word", "root")
        moved = durable(forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        forms = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    return near.join(forms, "word", "left").select(
        "word", F.when(common, F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(common, F.col("form_n")).alias("form_n"))
