"""Window means that may reach a leaderboard, from pane sums.

A long hopping window holds each tick dozens of times, but a ranking keeps a few symbols per window.
Here every task works out the means of its own symbols as stretches of windows with equal means, and
drops those that enough of its other symbols surely exceed. What is left hardly grows with the
number of symbols.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Seconds of windows and share of symbols that are dealt out together.
BLOCK, PARTS = 21_600, 24
#: Panes that a task works on at a time.
SLICE = 200_000

_SPANS = "symbol string, aggregation_type string, size long, slide long, number long, next long, average double"


def _ceil(a: np.ndarray, b: int) -> np.ndarray:
    return -(-a // b)


def _begins(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    found = np.ones(len(values), bool)
    found[1:] = values[1:] != values[:-1]
    return found


def _groups(table: pa.Table) -> np.ndarray:
    """Numbers of the stretches of rows with the same block and symbol."""
    symbol = table["symbol"].combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
    block = table["block"].to_numpy()
    return np.cumsum(_begins(symbol) | _begins(block))


def _means(group: np.ndarray, panes: dict[str, np.ndarray], size: int, slide: int, block: int, unit: int) -> tuple[np.ndarray, ...]:
    """Row, first window, window after the last, and mean of every stretch of windows with equal sums."""
    low, high = (_ceil((panes["block"] + i) * block - size, slide) for i in (0, 1))
    first = np.maximum((panes["pane_start"] - size) // slide + 1, _ceil(panes["first_end"] - size, slide))
    first, after = np.maximum(first, low), panes["pane_start"] // slide + 1
    enters = np.flatnonzero((first < after) & (first < high))
    leaves = enters[after[enters] < high[enters]]
    row, number = np.r_[enters, leaves], np.r_[first[enters], after[leaves]]
    place = (group[row] << 32) + number - low[row]
    order = np.argsort(place, kind="stable")
    row, number, place = row[order], number[order], place[order]
    sums, counts = (np.cumsum(np.r_[panes[c][enters], -panes[c][leaves]][order]) for c in ("_sum", "_count"))
    # Of changes at the same window only the last one's sums count.
    last = np.flatnonzero(_begins(place[::-1])[::-1])
    begins = np.flatnonzero(_begins(group[row]))
    before = np.searchsorted(begins, last, side="right") - 1
    sums, counts = (c[last] - np.r_[0, c][begins[before]] for c in (sums, counts))
    row, number = row[last], number[last]
    following = np.where(_begins(group[row][::-1])[::-1], high[row], np.r_[number[1:], number[:1]])
    held = counts > 0
    return row[held], number[held], following[held], sums[held].astype(np.float64) / (counts[held] * unit).astype(np.float64)


def _leading(row: np.ndarray, number: np.ndarray, after: np.ndarray, mean: np.ndarray, length: int, n: int) -> tuple[np.ndarray, ...]:
    """The same stretches, cut into cells of ``length`` windows, without those that ``n`` others exceed.

    A mean that holds in all windows of a cell bounds each of them, so where ``n`` symbols have such a
    mean, lower ones have no place in the cell.
    """
    cells = (after - 1) // length - number // length + 1
    at = np.repeat(np.arange(len(row)), cells)
    cell = number[at] // length + np.arange(len(at)) - np.repeat(np.cumsum(cells) - cells, cells)
    start, end, mean = np.maximum(number[at], cell * length), np.minimum(after[at], (cell + 1) * length), mean[at]
    whole = np.flatnonzero(end - start == length)
    whole = whole[np.lexsort((-mean[whole], cell[whole]))]
    # In order of cell and falling mean, the n-th of a cell is n - 1 places behind its first.
    first = np.flatnonzero(_begins(cell[whole]))
    nth = first[np.diff(np.r_[first, len(whole)]) >= n] + n - 1
    bounded, bound = np.r_[cell[whole[nth]], np.iinfo(np.int64).max], np.r_[mean[whole[nth]], 0.0]
    place = np.searchsorted(bounded, cell)
    kept = (bounded[place] != cell) | (mean >= bound[place])
    return row[at[kept]], start[kept], end[kept], mean[kept]


def merge_panes(panes: DataFrame, *dealt_by: str) -> DataFrame:
    """One row per symbol, pane_start and first_end, with its whole _sum and _count.

    Rows that were dealt out by some of these columns and ``dealt_by`` stay in their tasks.
    """
    keys = [*dealt_by, "symbol", "pane_start", "first_end"]
    return panes.groupBy(*keys).agg(F.sum("_sum").alias("_sum"), F.sum("_count").alias("_count"))


def leading_spans(panes: DataFrame, horizons: Sequence[tuple[int, int, str]], price_scale: int, n: int) -> DataFrame:
    """Stretches of windows in which a symbol may be among the ``n`` with the highest means.

    ``panes`` as from ``pane_sums``. Columns are symbol, aggregation_type, size, slide, number and next, the
    numbers of the first window and of the one after the last, and average.
    """
    longest = max(size for size, _, _ in horizons)
    block = max(BLOCK, longest)
    columns = ["pane_start", "first_end", "_sum", "_count", "block"]

    def work(table: pa.Table, group: np.ndarray) -> Iterator[pa.RecordBatch]:
        values = {c: table[c].to_numpy() for c in columns}
        symbols = table["symbol"].combine_chunks()
        for size, slide, tag in horizons:
            found = _means(group, values, size, slide, block, 10**price_scale)
            row, number, after, mean = _leading(*found, max(size // slide // 3, 1), n)
            same = lambda value: pa.array(np.full(len(row), value))
            tags = pa.DictionaryArray.from_arrays(np.zeros(len(row), np.int32), [tag]).cast(pa.string())
            arrays = [symbols.take(pa.array(row)), tags, same(size), same(slide), pa.array(number), pa.array(after), pa.array(mean)]
            yield pa.record_batch(arrays, names=["symbol", "aggregation_type", "size", "slide", "number", "next", "average"])

    def spans(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in source:
            held.append(batch)
            rows += batch.num_rows
            if rows >= SLICE:
                table = pa.Table.from_batches(held)
                group = _groups(table)
                # The last symbol may go on in the next batch.
                cut = int(np.searchsorted(group, group[-1]))
                if cut:
                    yield from work(table[:cut], group[:cut])
                held, rows = table[cut:].to_batches(), rows - cut
        if rows:
            table = pa.Table.from_batches(held)
            yield from work(table, _groups(table))

    blocks = F.sequence(F.floor(F.col("pane_start") / F.lit(block)), F.floor((F.col("pane_start") + longest) / F.lit(block)))
    part = F.pmod(F.hash("symbol"), F.lit(PARTS)).alias("part")
    dealt = panes.select("symbol", *columns[:-1], part, F.explode(blocks).alias("block")).repartition("block", "part")
    # One number that tells nearly all blocks and symbols apart sorts fastest.
    place = F.shiftleft("block", 32) + F.hash("symbol")
    merged = merge_panes(dealt, "block", "part").drop("part")
    return merged.sortWithinPartitions(place, "block", "symbol").mapInArrow(spans, _SPANS)
