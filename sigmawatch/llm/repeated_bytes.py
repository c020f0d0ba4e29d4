"""Removal of passages that occurred before, found in suffix arrays.

Every window of WINDOW bytes has an anchor, the short string in it with the least hash; equal windows
have equal anchors. A passage is a run of windows with one anchor. Hashes of anchors and passages
are put in order, so that equal passages become neighbours: all but the earliest go without a
look at their text, and anchors with one passage are done. The different passages of the other
anchors are brought together, and each task sorts the suffixes of what it gets: first only those
smaller than their successors, from which a scan of the buckets induces the order of the rest.
Neighbours whose common prefix is a whole window are equal windows, of which the first stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sigmawatch.llm import bytetext
from sigmawatch.llm.frames import small_side, stage
from sigmawatch.session import join_path

WINDOW = 100
ANCHOR = 24
#: Different passages of one anchor that a task compares at once; more are split and settled afterwards.
GROUP = 2000
#: Bytes whose suffixes are sorted together, unless one anchor has more.
SORTED_BYTES = 1 << 20
LAST = (1 << 63) - 1
#: Low bits of a packed anchor that hold its place; no text has more bytes.
PLACE_BITS = np.uint64(31)
#: A longer text is searched in pieces, and found passages are passed on so many at a time.
PIECE_BYTES, PIECE_ROWS = 4 << 20, 1 << 16
#: Symbols (a byte + 1, or 0 between passages) in one sort key of 9 bits each.
PACKED = 7


def anchors(block: bytetext.Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of each passage's anchor and of the passage, its first and last window as places in the
    block, and the owning row."""
    n = len(block.data)
    if n < WINDOW:
        return tuple(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64))
    places = np.arange(n - ANCHOR + 1)
    sums = bytetext.prefix_hashes(block.data)
    hashes = bytetext.span_hashes(sums, places, places + ANCHOR)
    least = (hashes >> PLACE_BITS << PLACE_BITS) | places.astype(np.uint64)
    size, want = 1, WINDOW - ANCHOR + 1
    while size < want:
        step = min(size, want - size)
        least = np.minimum(least[:-step], least[step:])
        size += step
    place = (least & ((np.uint64(1) << PLACE_BITS) - np.uint64(1))).astype(np.int64)
    row = np.repeat(np.arange(block.rows), np.diff(block.bounds))[: len(place)]
    whole = np.flatnonzero(np.arange(len(place)) + WINDOW <= block.bounds[row + 1])
    place, row = place[whole], row[whole]
    new = np.flatnonzero(np.diff(place, prepend=-1) | np.diff(row, prepend=-1) | (np.diff(whole, prepend=-2) != 1))
    first, last = whole[new], whole[np.append(new[1:], len(whole))[: len(new)] - 1]
    return hashes[place[new]], bytetext.span_hashes(sums, first, last + WINDOW), first, last, row[new]


def _pieces(block: bytetext.Block) -> Iterator[tuple[int, bytetext.Block]]:
    """The block; or, of a very long text, pieces that share no window, and where they begin."""
    if block.rows > 1 or len(block.data) <= PIECE_BYTES:
        yield 0, block
        return
    for start in range(0, len(block.data), PIECE_BYTES):
        data = block.data[start : start + PIECE_BYTES + WINDOW - 1]
        yield start, bytetext.Block(block.first, np.array([0, len(data)]), data)


def _by_doc(docs: DataFrame) -> DataFrame:
    """doc_id (null: the largest), a hash that tells rows with equal ids apart, and the text."""
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id"),
                       F.hash("text").alias("row"), "text")


def _passages(docs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, block in (p for b in bytetext.blocks(batch.column(2), PIECE_BYTES // 2) for p in _pieces(b)):
                anchor, passage, first, last, row = anchors(block)
                for i in range(0, len(row), PIECE_ROWS):
                    part = slice(i, i + PIECE_ROWS)
                    at, shift = pa.array(row[part] + block.first), start - block.bounds[row[part]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(anchor[part].view(np.int64)), pa.array(passage[part].view(np.int64)),
                         batch.column(0).take(at), batch.column(1).take(at),
                         pa.array((first[part] + shift).astype(np.int32)), pa.array((last[part] + shift).astype(np.int32))],
                        names=["anchor", "passage", "doc_id", "row", "first", "last"])

    return docs.mapInArrow(run, "anchor long, passage long, doc_id long, row int, first int, last int")


def _sifted(passages: DataFrame) -> DataFrame:
    """Runs of windows of passages that occurred before, with a null anchor; and with its anchor each
    passage that may share some windows with another one.

    Ranges of the order split a frequent passage. Where a batch begins or ends, a passage may have
    neighbours that its task does not see; it counts as one that has to be compared.
    """
    order = ["anchor", "passage", "doc_id", "row", "first"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            anchor, passage, doc, row, first, last = (c.to_numpy() for c in batch.columns)
            turn = np.append(True, anchor[1:] != anchor[:-1])
            new = turn | np.append(True, passage[1:] != passage[:-1])
            text = new | np.append(True, (doc[1:] != doc[:-1]) | (row[1:] != row[:-1]))
            again = ~text & np.append(False, first[1:] == first[:-1])  # the same row twice
            earliest, begun = (np.flatnonzero(starts)[np.cumsum(starts) - 1] for starts in (new, text))
            later = ~again & ((doc != doc[earliest]) | (first != first[begun]))
            group = np.cumsum(turn) - 1
            alone = np.bincount(group, ~later & ~again) == 1
            alone[[0, -1]] = False
            open_ = np.flatnonzero(~later & ~again & ~alone[group])

            gone = np.flatnonzero(later)
            apart = np.ones(len(gone), bool)
            a, b = gone[:-1], gone[1:]
            apart[1:] = (doc[a] != doc[b]) | (row[a] != row[b]) | (first[b] < first[a]) | (first[b] > last[a] + WINDOW)
            begin, end = gone[apart], gone[np.append(apart[1:], True)[: len(gone)]]
            at = np.concatenate((begin, open_))
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor[at], mask=np.arange(len(at)) < len(begin)), pa.array(doc[at]), pa.array(row[at]),
                 pa.array(first[at]), pa.array(last[np.concatenate((end, open_))])],
                names=["anchor", "doc_id", "row", "first", "last"])

    return passages.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(
        run, "anchor long, doc_id long, row int, first int, last int")


def _surroundings(texts: DataFrame) -> DataFrame:
    """anchor, part, parts, doc_id, row, first and the passage with all windows of each marked anchor."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, row, text, marks = batch.columns
            for i in range(batch.num_rows):
                data, found = text[i].as_py().encode(), marks[i].values
                first, last = (found.field(k).to_numpy() for k in (1, 2))
                passages = [data[a : b + WINDOW] for a, b in zip(first, last)]
                n = len(passages)
                yield pa.RecordBatch.from_arrays(
                    [found.field(0), found.field(3), pa.repeat(doc_id[i], n), pa.repeat(row[i], n),
                     pa.array(first), pa.array(passages, pa.binary())],
                    names=["anchor", "parts", "doc_id", "row", "first", "passage"])

    rows = texts.mapInArrow(run, "anchor long, parts long, doc_id long, row int, first int, passage binary")
    return rows.withColumn("part", F.expr("pmod(xxhash64(passage), parts)"))


def suffix_order(symbols: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Places of ``symbols`` in order of their suffixes' first WINDOW symbols or more.

    ``symbols`` starts and ends with 0; ``keys`` packs the symbols from each place on.
    """
    n = len(symbols)
    change = np.flatnonzero(np.diff(symbols)) if n > 1 else np.zeros(0, np.int64)
    run_end = np.append(change, n - 1)[np.searchsorted(change, np.arange(n))]
    rising = np.append(symbols[1:], 0)[run_end] > symbols[run_end]  # smaller than the successor

    direct = np.flatnonzero(rising & (symbols > 0))
    group = np.zeros(len(direct), np.int64)
    open_ = np.arange(len(direct))
    for depth in range(0, WINDOW, PACKED):
        at = np.minimum(direct[open_] + depth, n - 1)
        order = np.lexsort((keys[at], group[open_]))
        direct[open_], ranked = direct[open_][order], keys[at][order]
        new = np.append(True, (ranked[1:] != ranked[:-1]) | (np.diff(group[open_]) != 0))[: len(open_)]
        group[open_] = open_[np.flatnonzero(new)][np.cumsum(new) - 1]
        alone = new & np.append(new[1:], True)[: len(open_)]
        open_ = open_[~alone]
        if not len(open_):
            break

    starts = np.searchsorted(symbols[direct], np.arange(258))
    waiting: list[list[np.ndarray]] = [[] for _ in range(257)]
    out = []
    for symbol in range(257):
        if symbol == 0:
            bucket = np.flatnonzero(symbols == 0)
        else:
            induced = waiting[symbol]
            fresh = np.concatenate(induced) if induced else direct[:0]
            pieces = [fresh]
            while len(fresh):  # runs of one symbol induce each other
                fresh = fresh[symbols[fresh - 1] == symbol] - 1
                pieces.append(fresh)
            bucket = np.concatenate([*pieces, direct[starts[symbol] : starts[symbol + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        larger = before[symbols[before] > symbol]
        larger = larger[np.argsort(symbols[larger], kind="stable")]
        kinds, at = np.unique(symbols[larger], return_index=True)
        for kind, piece in zip(kinds, np.split(larger, at[1:]) if len(at) else []):
            waiting[kind].append(piece)
    return np.concatenate(out)


def equal_windows(passages: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passage and offset of every window, in order, and the number of the first equal window."""
    sizes = np.array([len(p) for p in passages])
    data = np.frombuffer(b"\0" + b"\0".join(passages) + b"\0", np.uint8).astype(np.int16) + 1
    begins = np.cumsum(sizes + 1) - sizes
    data[np.append(0, begins + sizes)] = 0
    padded = np.concatenate((data, np.zeros(PACKED, np.int16))).astype(np.int64)
    keys = np.zeros(len(data), np.int64)
    for k in range(PACKED):
        keys = keys << 9 | padded[k : k + len(data)]

    counts = sizes - WINDOW + 1
    owner = np.repeat(np.arange(len(passages)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    number = np.full(len(data), -1)
    number[begins[owner] + offset] = np.arange(len(owner))
    order = suffix_order(data, keys)
    order = order[number[order] >= 0]
    same = np.arange(1, len(order))
    for depth in (*range(0, WINDOW - PACKED, PACKED), WINDOW - PACKED):
        same = same[keys[order[same] + depth] == keys[order[same - 1] + depth]]
    new = np.ones(len(order), bool)
    new[same] = False
    starts = np.flatnonzero(new)
    windows = number[order]
    first = np.empty(len(owner), np.int64)
    first[windows] = np.minimum.reduceat(windows, starts)[np.cumsum(new) - 1] if len(windows) else windows
    return owner, offset, first


def _settled(surroundings: DataFrame) -> DataFrame:
    """Runs of windows (``first`` to ``last``) that occurred before, with a null name; and each
    still first window of an anchor that was split, by name."""
    def compare(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.sort_by([("doc_id", "ascending"), ("row", "ascending"), ("first", "ascending")])
        doc, row, start = (rows[c].to_numpy() for c in ("doc_id", "row", "first"))
        passages = rows["passage"].to_pylist()
        owner, offset, first = equal_windows(passages)
        place = start[owner] + offset
        later = (doc[owner] != doc[owner[first]]) | ((place != place[first]) & (row[owner] == row[owner[first]]))
        runs = np.flatnonzero(later & ~(np.append(False, later[:-1]) & (offset > 0)))
        ends = np.flatnonzero(later & ~(np.append(later[1:], False) & np.append(offset[1:] > 0, False)))
        split = np.flatnonzero(~later & (rows["parts"].to_numpy()[owner] > 1))
        names = [int.from_bytes(hashlib.blake2b(passages[owner[i]][offset[i] : offset[i] + WINDOW],
                                                digest_size=8).digest(), "little", signed=True) for i in split]
        at = np.concatenate((owner[runs], owner[split]))
        return pa.RecordBatch.from_arrays(
            [pa.array(doc[at]), pa.array(row[at]), pa.array(place[np.concatenate((runs, split))].astype(np.int32)),
             pa.array(place[np.concatenate((ends, split))].astype(np.int32)), pa.array([None] * len(runs) + names, pa.int64())],
            names=["doc_id", "row", "first", "last", "name"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        size = 0
        for batch in batches:
            table = pa.Table.from_batches([batch])
            key = np.column_stack([table[c].to_numpy() for c in ("anchor", "part")])
            cuts = np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1
            if held:
                last = [held[-1][c][-1].as_py() for c in ("anchor", "part")]
                cuts = np.append(0, cuts) if list(key[0]) != last else cuts
            lengths = np.append(0, np.cumsum(np.asarray(pc.binary_length(table["passage"]))))
            begin = 0
            for cut in cuts:
                if size + lengths[cut] - lengths[begin] >= SORTED_BYTES:
                    held.append(table.slice(begin, cut - begin))
                    yield compare(pa.concat_tables(held))
                    held, size, begin = [], 0, cut
            held.append(table.slice(begin))
            size += lengths[-1] - lengths[begin]
            held = [t for t in held if t.num_rows]
        if held:
            yield compare(pa.concat_tables(held))

    together = surroundings.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
    return together.mapInArrow(run, "doc_id long, row int, first int, last int, name long")


def _merged(runs: DataFrame) -> DataFrame:
    """doc_id, row and ``runs``, without overlaps, of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = []
            for found in batch.column(2):
                first, last = (found.values.field(k).to_numpy() for k in (0, 1))
                order = np.argsort(first, kind="stable")
                first, last = first[order], np.maximum.accumulate(last[order])
                apart = np.append(True, first[1:] > last[:-1] + WINDOW)
                lists.append((first[apart], last[np.append(apart[1:], True)]))
            flat = [pa.array(np.concatenate(c) if c else np.zeros(0), pa.int32()) for c in (list(zip(*lists)) or [(), ()])]
            bounds = np.cumsum([0, *(len(f) for f, _ in lists)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()), pa.StructArray.from_arrays(flat, ["first", "last"]))],
                names=["doc_id", "row", "runs"])

    return runs.groupBy("doc_id", "row").agg(F.collect_list(F.struct("first", "last")).alias("runs")).mapInArrow(
        run, "doc_id long, row int, runs array<struct<first int, last int>>")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """doc_id, row and ``runs``, the runs of windows of each document that occurred before."""
    sifted = stage(_sifted(_passages(docs)), "passages")
    open_ = sifted.where("anchor IS NOT NULL")
    shared = open_.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select(
        "anchor", F.ceil(F.col("n") / GROUP).alias("parts"))
    marks = open_.join(shared, "anchor").groupBy("doc_id", "row").agg(
        F.collect_list(F.struct("anchor", "first", "last", "parts")).alias("marks"))
    marked = docs.join(marks.hint("merge"), ["doc_id", "row"]).select("doc_id", "row", "text", "marks")
    settled = stage(_settled(_surroundings(marked)), "settled")
    split = settled.where("name IS NOT NULL")
    earliest = split.groupBy("name").agg(F.min(F.struct("doc_id", "first")).alias("source"))
    late = split.join(earliest, "name").where("doc_id <> source.doc_id OR first <> source.first")
    columns = ["doc_id", "row", "first", "last"]
    return _merged(sifted.where("anchor IS NULL").select(columns).unionByName(
        settled.where("name IS NULL").select(columns)).unionByName(late.select(columns)))


def drop_repeated_bytes(docs: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept``, the remaining bytes, for each row of ``docs``.

    A byte goes if a window of WINDOW bytes around it also starts earlier: in a document with a
    smaller doc_id, or further up in the same text. Rows that repeat a doc_id are no earlier
    occurrences of each other; a null doc_id counts as the largest; a null text is empty.
    """
    keyed = _by_doc(docs)
    runs = stage(repeated_spans(keyed), "runs")
    size = runs.agg(F.coalesce(F.sum(F.size("runs")), F.lit(0))).first()[0]
    joined = keyed.join(small_side(runs, size), ["doc_id", "row"], "left").select("doc_id", "text", "runs")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = []
            for text, found in zip(batch.column(1), batch.column(2)):
                data = (text.as_py() or "").encode()
                kept, spans = data, 0
                if found.is_valid:
                    first, last = (found.values.field(k).to_numpy() for k in (0, 1))
                    depth = np.zeros(len(data) + 1, np.int64)
                    np.add.at(depth, first, 1)
                    np.add.at(depth, last + WINDOW, -1)
                    gone = np.cumsum(depth)[:-1] > 0
                    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
                    spans = int((gone & ~np.append(False, gone[:-1])).sum())
                made.append((len(data), len(data) - len(kept), spans, kept))
            sizes, removed, spans, kept = zip(*made) if made else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    out = joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    return out.withColumn("doc_id", F.when(F.col("doc_id") != LAST, F.col("doc_id")))


def without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document loses to passages that occurred before, and a digest of what remains."""
    docs = spark.read.parquet(join_path(tables_dir, "documents.parquet"))
    return drop_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
