"""Periodic runs: stretches of a text that repeat the same words over and over.

The words of many texts become one sequence, which recompression turns into a
run-length grammar: in turns, repeats of one symbol and pairs of symbols are
replaced by new symbols, always the same way, until every text is one symbol
(Jez, 2015; I, 2017).  Equal stretches get equal symbols, so the grammar tells
how far two places agree in a logarithmic number of steps.

A run of period p and at least e periods covers e multiples of p in a row, all
with the same word.  These places, for every p, are the candidates; the
grammar extends each to both sides to its exact borders.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

# Words of one grammar; a longer text has one to itself.
WORDS_AT_ONCE = 1 << 20
CANDIDATES_AT_ONCE = 1 << 20


@dataclass(frozen=True)
class Level:
    """Symbols of one level.  Symbol k stands for the symbols ``first[k]`` to
    ``first[k + 1]`` of the level below; ``parent`` leads from there to k."""

    symbols: np.ndarray
    first: np.ndarray
    parent: np.ndarray
    repeats: bool

    def mirrored(self) -> Level:
        """The same level of the reversed sequence."""
        return Level(self.symbols[::-1], len(self.parent) - self.first[::-1],
                     len(self.symbols) - 1 - self.parent[::-1], self.repeats)


def _raise(symbols: np.ndarray, starts: np.ndarray, repeats: bool) -> Level:
    """Replace each group of symbols that begins at a start by one symbol."""
    first = np.append(np.flatnonzero(starts), len(symbols))
    heads = symbols[first[:-1]].astype(np.int64)
    sizes = np.diff(first)
    # What follows the head: the number of repeats, or the pair's other symbol.
    rest = sizes if repeats else np.where(sizes > 1, symbols[first[1:] - 1] + 1, 0)
    inner = heads >= 0
    keys = heads[inner] * (int(rest.max()) + 1) + rest[inner]
    heads[inner] = np.unique(keys, return_inverse=True)[1]
    return Level(heads.astype(np.int32), first.astype(np.int32), (np.cumsum(starts) - 1).astype(np.int32), repeats)


def compress(sequence: np.ndarray, seed: int = 5) -> list[Level]:
    """Levels of the grammar, from the sequence itself upwards.

    Negative numbers are fences: each occurs once and stays alone, so that no
    symbol reaches from one text into the next.
    """
    rng = np.random.Generator(np.random.PCG64(seed))
    symbols = sequence.astype(np.int32)
    levels = [Level(symbols, np.empty(0, np.int32), np.empty(0, np.int32), False)]
    while True:
        fresh = np.ones(len(symbols), bool)
        fresh[1:] = symbols[1:] != symbols[:-1]
        if not fresh.all():
            levels.append(_raise(symbols, fresh, True))
            symbols = levels[-1].symbols
        inner = symbols >= 0
        if not (inner[1:] & inner[:-1]).any():
            return levels
        # Every symbol can open a pair or close one, never both.
        opens = rng.random(int(symbols.max()) + 1) < 0.5
        opening = opens[np.maximum(symbols, 0)]
        there = inner[:-1] & inner[1:] & opening[:-1] & ~opening[1:]
        back = inner[:-1] & inner[1:] & ~opening[:-1] & opening[1:]
        starts = np.ones(len(symbols), bool)
        starts[1:] = ~(there if np.count_nonzero(there) >= np.count_nonzero(back) else back)
        levels.append(_raise(symbols, starts, False))
        symbols = levels[-1].symbols


def agreement(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols from place ``a`` on equal those from ``b`` on, for many
    pairs of different places within one text."""
    begin, a, b = a, a.copy(), b.copy()
    height = np.zeros(len(a), np.int32)
    # Upwards, as long as both places agree: skip what is left of a symbol, so
    # that both stand at the beginning of one.
    live = np.arange(len(a))
    for below, above in zip(levels, levels[1:]):
        live = live[below.symbols[a[live]] == below.symbols[b[live]]]
        if not len(live):
            break
        x, y = a[live], b[live]
        up_x, up_y = above.parent[x], above.parent[y]
        left_x, left_y = above.first[up_x + 1] - x, above.first[up_y + 1] - y
        inside = (above.first[up_x] != x) | (above.first[up_y] != y)
        step = np.where(inside, np.minimum(left_x, left_y), 0)
        rises = ~inside | (left_x == left_y)
        a[live] = np.where(rises, above.parent[x + step], x + step)
        b[live] = np.where(rises, above.parent[y + step], y + step)
        live = live[rises]
        height[live] += 1
    # Downwards: both symbols differ, but may begin alike.
    order = np.argsort(-height, kind="stable")
    a, b, height = a[order], b[order], height[order]
    for h in range(int(height[0]) if len(height) else 0, 0, -1):
        level, below = levels[h], levels[h - 1].symbols
        n = np.searchsorted(-height, -h, side="right")
        x, y = level.first[a[:n]], level.first[b[:n]]
        step = (below[x] == below[y]).astype(np.int32)
        if level.repeats:
            step *= np.minimum(level.first[a[:n] + 1] - x, level.first[b[:n] + 1] - y)
        a[:n], b[:n] = x + step, y + step
    out = np.empty_like(a)
    out[order] = a
    return out - begin


def _candidates(sequence: np.ndarray, longest: int, periods: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and periods p such that the ``periods`` places from there on, p
    apart, hold the same word.  All places are multiples of their p."""
    p, last = 1, longest // periods
    while p <= last:
        # As many periods as fit into one go.
        reach = min(last, p + max(0, CANDIDATES_AT_ONCE * p // len(sequence)))
        steps = np.arange(p, reach + 1)
        counts = np.maximum((len(sequence) - 1) // steps - periods + 2, 0)
        period = np.repeat(steps, counts)
        place = (np.arange(len(period)) - np.repeat(np.cumsum(counts) - counts, counts)) * period
        for k in range(1, periods):
            same = sequence[place] == sequence[place + k * period]
            place, period = place[same], period[same]
        if len(place):
            yield place.astype(np.int32), period.astype(np.int32)
        p = reach + 1


def runs_of(sequence: np.ndarray, min_length: int = 6, min_periods: int = 4) -> np.ndarray:
    """All runs of a sequence of texts between fences: rows of start, length
    and smallest period, by start, then period."""
    fences = np.flatnonzero(sequence < 0)
    longest = int(np.diff(fences).max()) - 1 if len(fences) > 1 else 0
    found = [np.empty((0, 3), np.int64)]
    forward = backward = None
    # The last known run at each place: its multiples need no second look.
    known, known_end = np.ones(len(sequence), np.int32), np.zeros(len(sequence), np.int32)
    for place, period in _candidates(sequence, longest, min_periods):
        last = place + (min_periods - 1) * period
        new = np.searchsorted(fences, place) == np.searchsorted(fences, last)
        new &= (last >= known_end[place]) | (period % known[place] != 0)
        place, period = place[new], period[new]
        if not len(place):
            continue
        if forward is None:
            forward = compress(sequence)
            backward = [level.mirrored() for level in forward]
        start = place - agreement(backward, len(sequence) - place, len(sequence) - place - period)
        length = place + period + agreement(forward, place, place + period) - start
        long = length >= np.maximum(min_length, min_periods * period)
        found.append(np.unique(np.stack([start, length, period], axis=1)[long].astype(np.int64), axis=0))
        # The smallest period of equal stretches comes last, and stays.
        for begin, size, step in found[-1][found[-1][:, 1] >= 2 * min_periods * found[-1][:, 2]][::-1].tolist():
            known[begin:begin + size], known_end[begin:begin + size] = step, begin + size
    rows = np.unique(np.concatenate(found), axis=0)
    # A run also repeats at each multiple of its period; the smallest comes first.
    again = np.zeros(len(rows), bool)
    again[1:] = (rows[1:, :2] == rows[:-1, :2]).all(axis=1)
    rows = rows[~again]
    return rows[np.lexsort((rows[:, 2], rows[:, 0]))]


def _examine(texts: pa.Array, min_length: int, min_periods: int) -> tuple[pa.Array, pa.Array]:
    """Runs and collapsed text of each text."""
    split = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    owner, words = pc.list_parent_indices(split).to_numpy(), split.flatten()
    filled = pc.not_equal(words, "")
    words, owner = words.filter(filled), owner[filled.to_numpy(zero_copy_only=False)]
    codes = words.dictionary_encode().indices.to_numpy()
    counts = np.bincount(owner, minlength=len(texts))
    # Text i lies behind the i-th fence.
    sequence = np.empty(len(codes) + len(texts) + 1, np.int32)
    offsets = np.concatenate([[0], np.cumsum(counts)])
    fences = offsets + np.arange(len(texts) + 1)
    inner = np.ones(len(sequence), bool)
    inner[fences] = False
    sequence[inner], sequence[fences] = codes, -1 - np.arange(len(fences))

    rows = runs_of(sequence, min_length, min_periods)
    text = np.searchsorted(fences, rows[:, 0]) - 1
    # Everything behind the first period of a run goes.
    cover = np.zeros(len(sequence) + 1, np.int64)
    np.add.at(cover, rows[:, 0] + rows[:, 2], 1)
    np.add.at(cover, rows[:, 0] + rows[:, 1], -1)
    kept = np.cumsum(cover)[:-1][inner] == 0
    kept_before = np.concatenate([[0], np.cumsum(kept)])[offsets]
    collapsed = pc.binary_join(pa.ListArray.from_arrays(pa.array(kept_before, pa.int32()), words.filter(kept)), " ")
    run = pa.StructArray.from_arrays([pa.array(rows[:, 0] - fences[text] - 1), pa.array(rows[:, 1]),
                                      pa.array(rows[:, 2])], ["start", "length", "period"])
    ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(texts)))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), run), collapsed


def _portions(texts: pa.Array) -> Iterator[pa.Array]:
    """Texts together up to about the size of one grammar."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False) // 6 + 1)
    start = 0
    while start < len(texts):
        done = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, done + WORDS_AT_ONCE, side="right")))
        yield texts.slice(start, end - start)
        start = end


def periodic_runs(docs: DataFrame, text_col: str = "text", min_length: int = 6, min_periods: int = 4) -> DataFrame:
    """Add ``runs`` and ``collapsed`` to every row, from its whole text.

    Words are what stands between ASCII white space, numbered from 0.  A run is
    a longest stretch of words in which words ``period`` apart are equal, for
    the smallest such period, with at least ``min_length`` words and
    ``min_periods`` periods.  ``runs`` lists start, length and period, by start,
    then period.  ``collapsed`` is the text with only the first period of each
    run, its words joined by one blank.  A null, empty or blank text has no runs
    and an empty collapsed text.  Other columns stay; columns with these two
    names are replaced.
    """
    docs = docs.drop("runs", "collapsed")
    run = "array<struct<start: bigint, length: bigint, period: bigint>>"
    schema = docs.select("*", F.lit(None).cast(run).alias("runs"), F.lit(None).cast("string").alias("collapsed")).schema

    def examine(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in _portions(batch.column(text_col)):
                found = _examine(texts, min_length, min_periods)
                yield pa.RecordBatch.from_arrays([*batch.slice(start, len(texts)).columns, *found],
                                                 [*batch.schema.names, "runs", "collapsed"])
                start += len(texts)

    return docs.mapInArrow(examine, schema)


def summarise_runs(found: DataFrame) -> DataFrame:
    """Replace ``runs`` and ``collapsed`` by their number, the run with the most
    periods (ties: the first) and digests.

    ``exponent_milli`` is length by period in thousandths, rounded down.  The
    four columns of that run are null where there is none.
    """
    none = F.lit(None).cast("struct<start: bigint, length: bigint, period: bigint>")
    most = F.aggregate("runs", none, lambda best, run: F.when(
        best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"]), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat_ws(",", run["start"], run["length"], run["period"]))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return (found.withColumns({
        "n_runs": F.size("runs").cast("long"), "_most": most, "runs_sha256": F.sha2(text, 256),
        "collapsed_sha256": F.sha2("collapsed", 256)})
        .withColumns({"start": F.col("_most.start"), "length": F.col("_most.length"), "period": F.col("_most.period"),
                      "exponent_milli": F.expr("1000 * _most.length div _most.period")})
        .drop("runs", "collapsed", "_most"))
