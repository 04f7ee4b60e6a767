"""Token counts by a finite-state transducer compiled from a byte-pair vocabulary.

A sequence of tokens is what the merges make of a text exactly if each two
neighbours are what they make of their own text. So reading a word character by
character, a state only needs to know, for each place where a later token could
still begin, the token that ends there and the tokens counted up to it. There
are finitely many such states; each is made when a text first reaches it. Every
transition says by how much the count grows.

Long texts are cut into chunks that are read independently. A blank leads every
state back to the start, so what a chunk does to any state is given by its
words before the first blank, its count, and its rest after the last blank.
These maps are then composed in the order of the chunks.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from varloom.llm.wordtable import WordTable

#: Characters of a text that one row holds.
CHUNK = 1 << 20
END = "</w>"
Place = tuple[str, str, int]  # characters since the place, token that ends there, tokens up to it less those up to now


class Transducer:
    """Counts the tokens of words spelled in the vocabulary's characters."""

    def __init__(self, path: str, most_states: int = 60_000):
        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        self.rank = {tuple(m): k for k, m in enumerate(model["merges"])}
        self.vocabulary = set(model["vocab"])
        bare = {t.removesuffix(END) for t in self.vocabulary}
        self.openings = {t[:k] for t in bare for k in range(len(t))}
        self.most_states = most_states
        self.fits = lru_cache(maxsize=200_000)(self.fits)
        self.restart()

    def restart(self) -> None:
        """Forget all states; those still needed are made again."""
        self.numbers: dict[tuple[Place, ...], int] = {}
        self.places: list[tuple[Place, ...]] = []
        self.moves: list[dict[str, tuple[int, int]]] = []
        self.ends: list[dict[str, int]] = []
        self.state((("", "", 0),))

    def state(self, places: tuple[Place, ...]) -> int:
        if places not in self.numbers:
            self.numbers[places] = len(self.places)
            self.places.append(places)
            self.moves.append({})
            self.ends.append({})
        return self.numbers[places]

    def fits(self, before: str, token: str) -> bool:
        """Whether the merges turn the text of both into just these two (or the one, if none is before)."""
        last = token.removesuffix(END)
        parts = [*before, *last[:-1], last[-1] + token[len(last) :]]
        while len(parts) > 1:
            ranks = [self.rank.get(pair, len(self.rank)) for pair in zip(parts, parts[1:])]
            k = min(range(len(ranks)), key=ranks.__getitem__)
            if ranks[k] == len(self.rank):
                break
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts == ([before, token] if before else [token])

    def token_to(self, state: int, unit: str, end: str) -> tuple[str, int]:
        """The token that ends with the next character, and the count with it."""
        for since, before, count in self.places[state]:
            token = since + unit + end
            if token in self.vocabulary and self.fits(before, token):
                return token, count + 1
        raise ValueError(f"the vocabulary can't spell {unit!r}")

    def move(self, state: int, unit: str) -> tuple[int, int]:
        token, grown = self.token_to(state, unit, "")
        kept = [(since + unit, before, count - grown) for since, before, count in self.places[state] if since + unit in self.openings]
        found = self.moves[state][unit] = self.state((*kept, ("", token, 0))), grown
        return found

    def count(self, units: str) -> int:
        if len(self.places) > self.most_states:
            self.restart()
        state, total = 0, 0
        for unit in units[:-1]:
            state, grown = self.moves[state].get(unit) or self.move(state, unit)
            total += grown
        if units[-1] not in self.ends[state]:
            self.ends[state][units[-1]] = self.token_to(state, units[-1], END)[1]
        return total + self.ends[state][units[-1]]


class WordCounter(WordTable):
    """Number of tokens of whole texts."""

    def __init__(self, path: str):
        super().__init__(path)
        self.transducer = Transducer(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        if not self.by_word:
            raise ValueError(f"{path} joins tokens over white space")

    def of_units(self, units: str) -> int:
        return self.transducer.count(units)

    def of_text(self, text: str) -> int:
        for token in self.special:
            if token in text:
                left, _, right = text.partition(token)
                return self.of_text(left) + 1 + self.of_text(right)
        clean = self.tokenizer.normalizer.normalize_str(text)
        return sum(self.transducer.count(piece) for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(clean))


@lru_cache(maxsize=1)
def counter_of(path: str) -> WordCounter:
    """One counter for all tasks that a worker process runs."""
    return WordCounter(path)


def chunk_map(counter: WordCounter, text: str) -> tuple[str, int, str | None]:
    """Words before the first blank, tokens between, and what follows the last blank (null without blank)."""
    head, blank, rest = text.partition(" ")
    if not blank:
        return head, 0, None
    middle, _, tail = rest.rpartition(" ")
    return head, sum(counter.values_of(middle)), tail


def composed(counter: WordCounter, maps: list[dict]) -> int:
    """Tokens of a text from the maps of its chunks, in order."""
    total, open_parts = 0, []
    for m in maps:
        open_parts.append(m["head"])
        if m["tail"] is not None:
            total += sum(counter.values_of("".join(open_parts))) + m["tokens"]
            open_parts = [m["tail"]]
    return total + sum(counter.values_of("".join(open_parts)))


def token_counts(documents: DataFrame, tokenizer: str, chunk: int = CHUNK) -> DataFrame:
    """doc_id, n_bytes and n_tokens of every document's whole text.

    Special strings inside texts count as one token each. Null and empty texts
    have no bytes and no tokens. Rows with the same id are counted one by one.
    """

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(tokenizer)
        for batch in batches:
            counts = [sum(counter.values_of(t.as_py())) if t.is_valid else 0 for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(tokenizer)
        for batch in batches:
            maps = [chunk_map(counter, t.as_py()) for t in batch.column(4)]
            columns = [pa.array(c, t) for c, t in zip(zip(*maps), (pa.string(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], *columns], ["row", "doc_id", "n_bytes", "place", "head", "tokens", "tail"])

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = counter_of(tokenizer)
        for batch in batches:
            counts = [composed(counter, maps) for maps in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    result = f"doc_id {kind}, n_bytes long, n_tokens long"
    rows = documents.select("doc_id", F.coalesce(F.octet_length(F.col("text").cast("string")), F.lit(0)).cast("long").alias("n_bytes"), F.col("text").cast("string"))
    long = rows.where(F.length("text") > chunk).withColumn("row", F.monotonically_increasing_id())
    starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1) / chunk).cast("int"))
    chunks = long.select("row", "doc_id", "n_bytes", "text", F.explode(starts).alias("place")).select(
        "row", "doc_id", "n_bytes", "place", F.substring("text", F.col("place") * chunk + 1, F.lit(chunk)).alias("chunk"))
    maps = chunks.repartition("row", "place").mapInArrow(
        mapped, f"row long, doc_id {kind}, n_bytes long, place int, head string, tokens long, tail string")
    texts = maps.groupBy("row", "doc_id", "n_bytes").agg(F.sort_array(F.collect_list(F.struct("place", "head", "tokens", "tail"))).alias("maps"))
    short = rows.where(F.col("text").isNull() | (F.length("text") <= chunk))
    return short.mapInArrow(whole, result).union(texts.drop("row").mapInArrow(joined, result))
