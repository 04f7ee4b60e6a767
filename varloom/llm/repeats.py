"""Removal of long byte strings that occur earlier in the corpus.

The corpus is parsed into phrases by content alone: every string of LENGTH bytes
holds one trigger, the GRAM bytes in it with the least rolling hash, and a phrase
is what the strings with the same trigger span. Phrases overlap so that no
string is lost, and equal strings lie at the same distance from equal triggers.

The dictionary of distinct phrases with their first places settles most of the
corpus: wherever a phrase comes again, all its strings are repeats. Only phrases
that share a trigger but differ can hide further repeats. The hashes of all their
strings of LENGTH bytes are sorted, and the least place among equal ones is the
string's first in the corpus. There is no suffix array: strings of one length only
need to be told equal or not, for which their hashes do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.llm.textscan import PIECE_BYTES, Scan, mix, pieces
from varloom.operators.ordered import ranked
from varloom.session import stored

LENGTH, GRAM = 100, 20
#: Phrases of one trigger beyond which its strings are dealt to the tasks one by one.
CROWD = 10_000
PHRASES = "trigger long, phrase long, doc_id long, place long, strings int, known boolean"


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """For each window of `width` values the place of its least, the first one if several."""
    place = np.arange(len(values))
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        left, right = place[:-step], place[step:]
        place = np.where(values[right] < values[left], right, left)
        reach += step
    return place


def phrases(texts: list[bytes], length: int = LENGTH, gram: int = GRAM) -> dict[str, np.ndarray]:
    """Phrases of all texts: text, place (of the first string), strings, trigger, phrase (hashes)."""
    at = Scan(texts)
    starts = np.arange(max(0, len(at.data) - gram + 1))
    grams = at.hashes(starts, starts + gram)
    best = least_places(grams, length - gram + 1)
    text = at.text_of(np.maximum(np.arange(len(best)), at.starts[0]))
    inside = np.flatnonzero((np.arange(len(best)) >= at.starts[text]) & (np.arange(len(best)) + length <= at.ends[text]))
    if not len(inside):
        return {k: np.zeros(0, np.int64) for k in ("text", "place", "strings", "trigger", "phrase")}
    fresh = np.flatnonzero(np.diff(best[inside], prepend=-1) | np.diff(text[inside], prepend=-1))
    first = inside[fresh]
    last = inside[np.append(fresh[1:], len(inside)) - 1]
    return {"text": text[first], "place": first - at.starts[text[first]], "strings": last - first + 1,
            "trigger": grams[best[first]].view(np.int64),
            "phrase": mix(at.hashes(first, last + length) + (best[first] - first).astype(np.uint64)).view(np.int64)}


def parsed(documents: DataFrame, length: int) -> DataFrame:
    """All phrases of the documents. known: the same batch of documents has the phrase before."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = batch.column(0).to_numpy(), []
            for first, texts in pieces(batch.column(1).to_pylist()):
                p = phrases(texts, length)
                found.append((p["trigger"], p["phrase"], ids[first + p["text"]], p["place"], p["strings"]))
            if not found:
                continue
            trigger, phrase, doc, place, strings = map(np.concatenate, zip(*found))
            order = np.lexsort((place, doc, phrase))
            known = np.zeros(len(order), bool)
            known[order[1:]] = phrase[order[1:]] == phrase[order[:-1]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (
                trigger, phrase, doc, place, strings.astype(np.int32), known)],
                ["trigger", "phrase", "doc_id", "place", "strings", "known"])

    return documents.mapInArrow(scan, PHRASES)


def settled(rows: DataFrame) -> DataFrame:
    """doc_id, place, strings, trigger, again of phrases with a trigger that occurs elsewhere too.

    again: the phrase has an earlier place, so all of its strings are repeats.
    Else it is the first of its kind, and others share its trigger. Each task
    reads its triggers in order and holds one batch of rows. Phrases known to
    come again need no comparison, so they are spread over all tasks.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, before = None, (None, None)  # the last row waits for the next one
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
            trigger, phrase = table.column("trigger").to_numpy(), table.column("phrase").to_numpy()
            n = len(trigger) - 1
            same_trigger = np.append(trigger[1:] == trigger[:-1], False)
            first_of_trigger = np.insert(trigger[1:] != trigger[:-1], 0, before[0] != trigger[0])
            again = ~first_of_trigger & (phrase == np.insert(phrase[:-1], 0, before[1] or 0))
            again |= table.column("known").to_numpy()
            yield chosen(table.slice(0, n), (again | same_trigger | ~first_of_trigger)[:n], again[:n])
            if n:
                before = (trigger[n - 1], phrase[n - 1])
            held = table.slice(n).to_batches()[0]
        if held is not None and held.num_rows:
            t, p = held.column("trigger")[0].as_py(), held.column("phrase")[0].as_py()
            again = held.column("known")[0].as_py() or before == (t, p)
            yield chosen(pa.Table.from_batches([held]), np.array([again or before[0] == t]), np.array([again]))

    def chosen(table: pa.Table, keep: np.ndarray, again: np.ndarray) -> pa.RecordBatch:
        kept = table.select(["doc_id", "place", "strings", "trigger"]).append_column("again", pa.array(again)).filter(pa.array(keep))
        return pa.RecordBatch.from_arrays([c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in kept.columns], kept.column_names)

    ordered = rows.repartition("trigger", F.when(F.col("known"), F.col("doc_id"))).sortWithinPartitions(
        "known", "trigger", "phrase", "doc_id", "place")
    return ordered.mapInArrow(scan, "doc_id long, place long, strings int, trigger long, again boolean")


def strings_of(data: list[bytes], trigger: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrase, offset and key of each string in the phrases; keys are equal for equal strings of the same trigger."""
    at = Scan(data)
    counts = np.fromiter(map(len, data), np.int64, len(data)) - length + 1
    owner = np.repeat(np.arange(len(data)), counts)
    offset = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    start = at.starts[owner] + offset
    return owner, offset, (at.hashes(start, start + length) ^ mix(trigger.view(np.uint64))[owner]).view(np.int64)


def repeated(key: np.ndarray, doc: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Indices of all strings but the first of each key."""
    order = np.lexsort((place, doc, key))
    return order[1:][key[order[1:]] == key[order[:-1]]]


def runs_of(doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, first place and length of each run of neighbouring strings."""
    order = np.lexsort((place, doc))
    doc, place = doc[order], place[order]
    cut = np.flatnonzero((np.diff(doc, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1))
    return doc[cut], place[cut], np.diff(np.append(cut, len(doc)))


def crowded(contested: DataFrame) -> frozenset[int]:
    """Triggers with more than CROWD phrases: at most one for every CROWD phrases of the corpus."""
    return frozenset(r.trigger for r in contested.groupBy("trigger").count().where(F.col("count") > CROWD).collect())


def spelled(documents: DataFrame, wanted: DataFrame, length: int, crowds: frozenset[int]) -> DataFrame:
    """The wanted phrases with their bytes; for triggers in `crowds` their single strings, without bytes.

    Strings are dealt by `key`. Those that come again within a piece of a batch are
    `known` repeats and go along as runs, so a string that very many documents
    hold gives one row for each piece.
    """

    def single(rows: list[tuple]) -> pa.RecordBatch:
        doc, place, trigger, data = zip(*rows)
        owner, offset, key = strings_of(data, np.array(trigger, np.int64), length)
        doc, place = np.array(doc, np.int64)[owner], np.array(place, np.int64)[owner] + offset
        later = repeated(key, doc, place)
        first = np.delete(np.arange(len(key)), later)
        run_doc, run_place, strings = runs_of(doc[later], place[later])
        return batch_of(np.append(doc[first], run_doc), np.append(place[first], run_place), np.append(key[first], run_doc),
                        np.append(np.ones(len(first), np.int64), strings), np.arange(len(first) + len(strings)) >= len(first),
                        [None] * (len(first) + len(strings)))

    def batch_of(*columns) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.bool_(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                          ["doc_id", "place", "key", "strings", "known", "bytes"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held, size = [], 0
            for doc_id, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                data, whole = text.as_py().encode("utf-8", "replace"), []
                for s in spans.as_py():
                    part = data[s["place"] : s["place"] + s["strings"] + length - 1]
                    if s["trigger"] in crowds:
                        held.append((doc_id, s["place"], s["trigger"], part))
                        size += len(part)
                    else:
                        whole.append((doc_id, s["place"], s["trigger"], s["strings"], False, part))
                if whole:
                    yield batch_of(*zip(*whole))
                if size >= PIECE_BYTES:
                    yield single(held)
                    held, size = [], 0
            if held:
                yield single(held)

    spans = wanted.groupBy("doc_id").agg(F.collect_list(F.struct("place", "strings", "trigger")).alias("spans"))
    return documents.join(spans, "doc_id").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, place long, key long, strings int, known boolean, bytes binary")


def compared(contested: DataFrame, length: int, bundles: int) -> DataFrame:
    """doc_id, place, strings: runs of repeated strings in phrases that share a trigger."""

    def compare(table: pa.Table) -> pa.Table:
        known = table.column("known").to_numpy()
        whole = table.column("bytes").is_valid().to_numpy()
        doc, place, key, strings = (table.column(c).to_numpy() for c in ("doc_id", "place", "key", "strings"))
        owner, offset, keys = strings_of(table.column("bytes").drop_null().to_pylist(), key[whole], length)
        one = ~known & ~whole
        docs, places = np.append(doc[whole][owner], doc[one]), np.append(place[whole][owner] + offset, place[one])
        later = repeated(np.append(keys, key[one]), docs, places)
        runs = zip(runs_of(docs[later], places[later]), (doc[known], place[known], strings[known]))
        return pa.table({c: pa.array(np.append(*r), t) for c, t, r in zip(
            ("doc_id", "place", "strings"), (pa.int64(), pa.int64(), pa.int32()), runs)})

    return contested.groupBy(F.pmod(F.xxhash64("key"), F.lit(bundles)).alias("bundle")).applyInArrow(
        compare, "doc_id long, place long, strings int")


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """doc_id, kept (bytes), n_bytes, n_removed and n_spans of every document.

    A byte goes if a string of `length` bytes that covers it also starts earlier:
    in a document with a smaller id, or before in the same one. Null texts are
    empty, and an empty table gives an empty one. Rows without id come first.
    Rows that share an id are documents of their own, in the order of their
    texts: of repeated rows one keeps its text.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    if texts.groupBy("doc_id").count().where("doc_id is null or count > 1").isEmpty():
        return _without_repeats(texts, length)
    texts = ranked(texts, ["doc_id", "text"], out_col="place")
    found = _without_repeats(texts.select(F.col("place").alias("doc_id"), "text"), length)
    return texts.select(F.col("doc_id").alias("name"), F.col("place").alias("doc_id")).join(found, "doc_id").drop("doc_id").select(
        F.col("name").alias("doc_id"), "kept", "n_bytes", "n_removed", "n_spans")


def _without_repeats(texts: DataFrame, length: int) -> DataFrame:
    """`without_repeats` for rows with ids of their own."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
                data = (text.as_py() or "").encode("utf-8", "replace")
                parts, end, removed, runs = [], 0, 0, 0
                for s in sorted(spans.as_py() or [], key=lambda s: s["place"]):
                    stop = s["place"] + s["strings"] + length - 1
                    if s["place"] > end or not runs:
                        runs += 1
                        parts.append(data[end : s["place"]])
                        end = s["place"]
                    removed += max(0, stop - end)
                    end = max(end, stop)
                kept = b"".join(parts) + data[end:]
                rows.append((doc_id, kept, len(data), removed, runs))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()))],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    shared = stored(settled(parsed(texts.where(F.octet_length("text") >= length), length)), "shared-phrases")
    contested = shared.where("not again")
    bundles = max(1, contested.count() // 20_000)
    hidden = compared(spelled(texts, contested, length, crowded(contested)), length, bundles)
    runs = shared.where("again").select("doc_id", "place", "strings").union(hidden)
    spans = stored(runs.groupBy("doc_id").agg(F.collect_list(F.struct("place", "strings")).alias("spans")), "repeat-spans")
    return texts.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long")
