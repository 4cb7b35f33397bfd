"""Scoring texts with a hierarchical Pitman-Yor language model.

Every word is a restaurant whose customers are the words that follow it. A customer sits down at a
table of its own word, or opens a new one, which sends a customer to the parent that all restaurants
share: the restaurant of single words, over an even spread of the vocabulary and one unknown word.
Gibbs sweeps seat the customers of each word anew, given the tables of the sweep before, and a text's
probability averages the predictions of the last sweeps.

A word that follows another only once always has one table, so sweeps touch repeated pairs alone.

Texts are kept in blocks of a few million words. A block sends each pair of words that it holds once,
with its count, to the bucket of that pair. Buckets add up the counts, and later answer each block
with the tables of its pairs. So what is shuffled are packed arrays with one entry per pair and block,
whatever the number of texts. Single words have buckets of their own, which seat the parent's customers:
in each sweep, a bucket of pairs tells them how many customers share a table, once per word, and gets
back what it needs to seat its pairs anew. Nothing is gathered on the driver but totals and a bounded
list of frequent words.

A null text is empty: it is its end alone. Rows that are equal are scored each. Without any training
text, all words are unknown and equally likely.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewatch.llm.tables import WorkTables, slices
from ridewatch.llm.words import SPACED, ascending, distinct, hash_words, mix

#: What stands before a word counted by itself, what a text ends with, and what stands before its first word.
ALONE, END, START = 0, 1, 2

#: Bytes of text in a block, and words of all texts for each bucket.
BLOCK_BYTES = 12 << 20
BUCKET_WORDS = 2_000_000
#: Buckets of pairs for each bucket of single words.
PAIR_BUCKETS = 6
#: Pairs that begin with a word of at least this share of all words are dealt over all buckets of pairs.
FREQUENT = 1 / 4000


@dataclass(frozen=True)
class Seating:
    """Discounts and strengths of restaurants and of their parent, and how many sweeps are made and averaged."""

    discount: float = 0.75
    strength: float = 1.0
    parent_discount: float = 0.6
    parent_strength: float = 10.0
    sweeps: int = 4
    averaged: int = 2


@dataclass(frozen=True)
class Buckets:
    """Where pairs of words are counted: by their first word, or by both where the first is frequent. Single words follow."""

    number: int
    frequent: np.ndarray

    def of_pairs(self, before: np.ndarray, word: np.ndarray, frequent: np.ndarray) -> np.ndarray:
        """The bucket of each pair; ``frequent`` tells if its first word is."""
        return (mix(before ^ np.where(frequent, mix(word), np.uint64(0))) % np.uint64(self.number)).astype(np.int64)

    def of_words(self, word: np.ndarray) -> np.ndarray:
        return self.number + (mix(word) % np.uint64(1 + self.number // PAIR_BUCKETS)).astype(np.int64)


@dataclass(frozen=True)
class PairCounts:
    """Texts in blocks, the buckets of their pairs, and for each bucket its single words or repeated pairs with their customers.

    ``names`` are a bucket's words. Pairs are their ``first`` and ``second`` places among these.
    """

    blocks: DataFrame
    buckets: Buckets
    counted: DataFrame
    tables: WorkTables


def noise(*keys: np.ndarray, sweep: int) -> np.ndarray:
    """Seeds of the draws of a sweep: the xxHash64 of each row's keys, then of the sweep, each seeded by the one before."""
    a, b, c, d, e = (np.uint64(x) for x in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))

    def turned(h: np.ndarray, bits: int) -> np.ndarray:
        return (h << np.uint64(bits)) | (h >> np.uint64(64 - bits))

    def finished(h: np.ndarray) -> np.ndarray:
        h = (h ^ (h >> np.uint64(33))) * b
        h = (h ^ (h >> np.uint64(29))) * c
        return h ^ (h >> np.uint64(32))

    h = np.full(len(keys[0]), 42, np.uint64)
    for key in keys:
        h = finished(turned((h + e + np.uint64(8)) ^ (turned(key * b, 31) * a), 27) * a + d)
    return finished(turned((h + e + np.uint64(4)) ^ (np.full(1, sweep, np.uint64) * a), 23) * b + c)


def seat(customers: np.ndarray, opening: np.ndarray, discount: float, noise: np.ndarray) -> np.ndarray:
    """Tables that the customers of each word fill, where ``opening`` is the weight of a new table.

    The first 32 customers are seated one by one and later ones in groups of a sixteenth of those
    seated, which open their expected number of tables. ``noise`` seeds each word's draws.
    """
    top, seated = int(customers.max(initial=0)), 1
    order = ascending((top - customers).view(np.uint64))  # those who still stand come first
    standing, opening, noise = customers[order], opening[order], noise[order]
    tables = np.minimum(standing, 1).astype(np.float64)
    while seated < top:
        n = len(standing) - int(np.searchsorted(standing[::-1], seated, "right"))
        standing, opening, noise = standing[:n], opening[:n], mix(noise[:n] + np.uint64(0x9E3779B97F4A7C15))
        size = 1 if seated < 32 else seated // 16
        draw = (noise >> np.uint64(11)).astype(np.float64) / 2.0**53
        tables[:n] += np.floor(np.minimum(standing - seated, size) * opening / (opening + seated - discount * tables[:n]) + draw)
        seated += size
    out = np.empty(len(order), np.int64)
    out[order] = tables
    return np.clip(out, np.minimum(customers, 1), customers)


def pack(values: np.ndarray) -> bytes:
    """Numbers from 0 on as compressed bytes: the first bytes of all numbers before their second ones, without leading zeros."""
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    raw = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize)[:, :width].T)
    return raw.nbytes.to_bytes(8, "little") + bytes([width]) + pa.compress(raw, "zstd", asbytes=True)


def unpack(data: bytes, kind: type) -> np.ndarray:
    raw = pa.decompress(memoryview(data)[9:], int.from_bytes(data[:8], "little"), "zstd")
    planes = np.frombuffer(raw, np.uint8).reshape(data[8], -1)
    out = np.zeros((planes.shape[1], np.dtype(kind).itemsize), np.uint8)
    for i, plane in enumerate(planes):
        out[:, i] = plane
    return out.view(kind).ravel()


def _blocks(docs: DataFrame) -> DataFrame:
    """Texts in blocks: each word is its number in the block's ``vocabulary``, where frequent words come first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId() << 32
        for number, batch in enumerate(slices(batches, max_bytes=BLOCK_BYTES)):
            words = hash_words(batch.column("text"), SPACED)
            edges = np.stack([words.first[:-1], words.first[1:]], 1).ravel()
            one, which = distinct(words.hashes)
            vocabulary = np.concatenate((np.array([START, END], np.uint64), words.hashes[one]))
            tokens = np.insert(which + 2, edges, np.tile([0, 1], batch.num_rows))
            counts = np.bincount(tokens)
            order = np.argsort(-counts, kind="stable")
            rank = np.empty(len(order), np.int32)
            rank[order] = np.arange(len(order), dtype=np.int32)
            often = vocabulary[counts >= FREQUENT * len(tokens)].view(np.int64)
            sizes = np.diff(words.first).astype(np.int64) + 2
            train = batch.column("train").to_numpy(zero_copy_only=False).astype(np.uint8)
            packed = [pack(x) for x in (sizes, train, vocabulary[order], rank[tokens])]
            ids = pa.ListArray.from_arrays(pa.array([0, batch.num_rows], pa.int32()), batch.column("doc_id"))
            columns = [pa.array([task + number]), pa.array([len(tokens)]), pa.array([often]), ids, *(pa.array([x], pa.binary()) for x in packed)]
            yield pa.RecordBatch.from_arrays(columns, names=["block", "n", "often", "ids", "sizes", "train", "vocabulary", "tokens"])

    kind = dict(docs.dtypes)["doc_id"]
    fields = f"block long, n long, often array<long>, ids array<{kind}>, sizes binary, train binary, vocabulary binary, tokens binary"
    return docs.select("doc_id", "text", "train").mapInArrow(run, fields)


def pair_hash(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Tells the pairs of one bucket apart, in 56 bits."""
    return mix(mix(before) + word) >> np.uint64(8)


class Block:
    """The distinct words of a block, then its distinct pairs, and how often training texts hold them."""

    def __init__(self, row: dict[str, bytes], buckets: Buckets) -> None:
        vocabulary, tokens = unpack(row["vocabulary"], np.uint64), unpack(row["tokens"], np.int32).astype(np.int64)
        self.vocabulary, self.sizes = vocabulary, unpack(row["sizes"], np.int64)
        train = np.repeat(unpack(row["train"], np.uint8), self.sizes)
        follows = np.flatnonzero(vocabulary[tokens] != START)
        self.word_of = tokens[follows]
        one, self.pair_of = distinct((tokens[follows - 1] * len(vocabulary) + self.word_of).view(np.uint64))
        pairs = follows[one]
        self.first, self.second = tokens[pairs - 1], tokens[pairs]
        self.before = np.concatenate((np.full(len(vocabulary), ALONE, np.uint64), vocabulary[self.first]))
        self.word = np.concatenate((vocabulary, vocabulary[self.second]))
        counts = np.bincount(tokens, train, len(vocabulary)), np.bincount(self.pair_of, train[follows], len(pairs))
        self.count = np.concatenate(counts).astype(np.int64)
        pair = slice(len(vocabulary), None)
        frequent = np.isin(vocabulary, buckets.frequent)[self.first]
        bucket = np.concatenate((buckets.of_words(vocabulary), buckets.of_pairs(self.before[pair], self.word[pair], frequent)))
        self.bucket = bucket.astype(np.min_scalar_type(2 * buckets.number))

    def _dealt(self, order: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        bucket = self.bucket[order]
        for part in np.split(order, np.flatnonzero(np.diff(bucket)) + 1):
            if len(part):
                yield int(self.bucket[part[0]]), part

    def counts(self) -> Iterator[tuple[int, bytes, bytes, bytes, bytes]]:
        """For each bucket, the pairs of training texts: first words, how many pairs each begins, second words and counts."""
        trained = np.flatnonzero(self.count)
        for bucket, part in self._dealt(trained[np.argsort(self.bucket[trained], kind="stable")]):
            before = self.before[part]
            runs = np.concatenate(([0], np.flatnonzero(before[1:] != before[:-1]) + 1))
            yield bucket, pack(before[runs]), pack(np.diff(runs, append=len(part)).astype(np.int64)), pack(self.word[part]), pack(self.count[part])

    def order(self) -> tuple[np.ndarray, np.ndarray]:
        """The order in which pairs are looked up, and their hashes. Sorted hashes take less space."""
        hashes = pair_hash(self.before, self.word)
        order = ascending(hashes)
        return order[np.argsort(self.bucket[order], kind="stable")], hashes

    def questions(self) -> Iterator[tuple[int, bytes, bytes]]:
        """For each bucket, hashes and counts of all pairs."""
        order, hashes = self.order()
        for bucket, part in self._dealt(order):
            yield bucket, pack(hashes[part]), pack(self.count[part])


def _sent(blocks: DataFrame, buckets: Buckets, messages: Callable[[Block], Iterator[tuple]], names: list[str]) -> DataFrame:
    """What all blocks send: one row for each block and bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                for bucket, *packed in messages(Block(row, buckets)):
                    yield pa.RecordBatch.from_pylist([{"block": row["block"], "bucket": bucket, **dict(zip(names, packed, strict=True))}])

    fields = ", ".join(f"{n} binary" for n in names)
    return blocks.select("block", "sizes", "train", "vocabulary", "tokens").mapInArrow(run, f"block long, bucket long, {fields}")


#: A bucket's single words or pairs, what a bucket of pairs asks one of words, and what it is answered.
PACKED = {"bucket": "long", "words": "long", "total": "long"} | dict.fromkeys(("names", "first", "second", "customers", "tables"), "binary")
ASKED = {"bucket": "long", "asker": "long"} | dict.fromkeys(("names", "second", "first"), "binary")
TOLD = {"bucket": "long", "teller": "long", "guests": "long", "filled": "long"} | dict.fromkeys(("names", "tables", "sent", "rooms"), "binary")


def _fields(kinds: dict[str, str]) -> str:
    return ", ".join(f"{name} {kind}" for name, kind in kinds.items())


def _row(kinds: dict[str, str], **values: int | np.ndarray) -> pa.Table:
    """One row of packed arrays; what is not given is null."""
    packed = {n: pack(v) if isinstance(v, np.ndarray) else v for n, v in values.items()}
    return pa.table({n: pa.array([packed.get(n)], pa.int64() if kind == "long" else pa.binary()) for n, kind in kinds.items()})


def _joined(messages: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([unpack(x, kind) for x in messages.column(name).to_pylist()])


def count_pairs(docs: DataFrame) -> PairCounts:
    """How often words and pairs of words stand in those texts whose ``train`` is true."""
    if "doc_id" not in docs.columns:
        docs = docs.withColumn("doc_id", F.lit(None).cast("long"))
    tables = WorkTables(docs.sparkSession, "language-model")
    blocks = tables.save(_blocks(docs), "blocks")
    size = blocks.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # A word with this share of all words has it in some block.
    often = blocks.select(F.explode("often").alias("word"), (F.col("n") * FREQUENT).alias("n")).groupBy("word").agg(F.sum("n").alias("n"))
    frequent = [r.word for r in often.orderBy(F.desc("n"), "word").limit(int(1 / FREQUENT)).collect()]
    buckets = Buckets(1 + size // BUCKET_WORDS, np.array(frequent, np.int64).view(np.uint64))

    def run(messages: pa.Table) -> pa.Table:
        bucket = messages.column("bucket")[0].as_py()
        before, word = np.repeat(_joined(messages, "first", np.uint64), _joined(messages, "lengths", np.int64)), _joined(messages, "second", np.uint64)
        one, which = distinct(mix(mix(before) + word))
        customers = np.bincount(which, _joined(messages, "counts", np.int64)).astype(np.int64)
        if bucket >= buckets.number:
            order = ascending(word[one])
            names, customers = word[one][order], customers[order]
            words = customers[names != START]
            return _row(PACKED, bucket=bucket, words=len(words), total=int(words.sum()), names=names, customers=customers)
        one, customers = one[customers > 1], customers[customers > 1]
        both = np.concatenate((before[one], word[one]))
        named, place = distinct(both)
        names = both[named]
        order = np.argsort(buckets.of_words(names), kind="stable")
        rank = np.empty(len(order), np.int32)
        rank[order] = np.arange(len(order), dtype=np.int32)
        first, second = np.split(rank[place], 2)
        pairs = ascending(first.astype(np.uint64) * np.uint64(len(names)) + second.astype(np.uint64))  # takes less space
        customers = customers[pairs]
        return _row(PACKED, bucket=bucket, words=0, total=0, names=names[order], first=first[pairs], second=second[pairs], customers=customers, tables=np.ones_like(customers))

    counted = _sent(blocks, buckets, Block.counts, ["first", "lengths", "second", "counts"]).groupBy("bucket").applyInArrow(run, _fields(PACKED))
    return PairCounts(blocks, buckets, tables.save(counted, "counted"), tables)


@dataclass(frozen=True)
class Model:
    """The last sweeps: weights of a new table in the parent, and its customers; and the training words and vocabulary."""

    seating: Seating
    total: int
    vocabulary: int
    parents: list[tuple[float, float]]

    def predict(self, block: Block, values: Callable[[int], np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each word of a block, if it is known and its log10 probability by count plus one; for each pair, the model's."""
        s, d = self.seating, self.seating.discount
        size, even = len(block.vocabulary), 1 / (self.vocabulary + 1)
        customers = values(0)
        count, customers = customers[:size], customers[size:]
        mean = np.zeros(len(customers))
        samples = len(self.parents)
        for i, (guests, spare) in enumerate(self.parents):
            tables, sent, rooms = (values(1 + i + k * samples) for k in range(3))
            p = (sent - s.parent_discount * tables[:size]) / (s.parent_strength + guests) + spare * even
            p = np.where(count > 0, p, spare * even)[block.second]
            new = s.strength + d * rooms[block.first]
            seated = (customers - d * tables[size:] + new * p) / (s.strength + count[block.first])
            mean += np.where(count[block.first] > 0, seated, p)
        return count > 0, np.log10((count + 1) / float(self.total + self.vocabulary + 1)), np.log10(mean / len(self.parents))


def _asked(pairs: DataFrame, buckets: Buckets) -> DataFrame:
    """For each bucket of single words, how many customers joined the table of another, by their own word and by the one before."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            names = unpack(row["names"], np.uint64)
            joined = unpack(row["customers"], np.int64) - unpack(row["tables"], np.int64)
            second, first = (np.bincount(unpack(row[x], np.int32), joined, len(names)).astype(np.int64) for x in ("second", "first"))
            bucket = buckets.of_words(names)
            edges = [0, *(np.flatnonzero(np.diff(bucket)) + 1), len(names)]
            for part in (slice(i, j) for i, j in zip(edges, edges[1:], strict=False) if i < j):
                yield from _row(ASKED, bucket=int(bucket[part.start]), asker=row["bucket"], names=names[part], second=second[part], first=first[part]).to_batches()

    return pairs.select("bucket", "names", "first", "second", "customers", "tables").mapInArrow(run, _fields(ASKED))


def _parent(words: DataFrame, asked: DataFrame, opening: float, discount: float, sweep: int) -> DataFrame:
    """Seat the parent's customers. Each bucket of words answers those that asked, and tells itself about all its words.

    Of each word, ``tables`` and ``sent`` are its tables and customers in the parent, and ``rooms`` the
    tables in its own restaurant: its customers, less those who joined others.
    """

    def run(words: pa.Table, asked: pa.Table) -> pa.Table:
        row, bucket = words.to_pylist()[0], words.column("bucket")[0].as_py()
        names, sent = unpack(row["names"], np.uint64), unpack(row["customers"], np.int64)
        rooms, places = sent.copy(), []
        for message in asked.to_pylist():
            place = np.searchsorted(names, unpack(message["names"], np.uint64))
            sent[place] -= unpack(message["second"], np.int64)
            rooms[place] -= unpack(message["first"], np.int64)
            places.append((message["asker"], place))
        sent[names == START] = 0
        tables = seat(sent, np.full(len(names), opening), discount, noise(names, sweep=sweep))
        own = _row(TOLD, bucket=bucket, teller=bucket, guests=int(sent.sum()), filled=int(tables.sum()), names=names, tables=tables, sent=sent, rooms=rooms)
        return pa.concat_tables([own, *(_row(TOLD, bucket=asker, teller=bucket, tables=tables[x], sent=sent[x], rooms=rooms[x]) for asker, x in places)])

    return words.groupBy("bucket").cogroup(asked.groupBy("bucket")).applyInArrow(run, _fields(TOLD))


def _sweeps(pairs: PairCounts, seating: Seating) -> tuple[DataFrame, Model]:
    """Seat all customers. Gives the tables of each bucket in each averaged ``sample``; the first also names its words and pairs."""
    tables, buckets = pairs.tables, pairs.buckets
    words, repeated = pairs.counted.where(F.col("bucket") >= buckets.number), pairs.counted.where(F.col("bucket") < buckets.number)
    total, vocabulary = words.agg(F.coalesce(F.sum("total"), F.lit(0)), F.coalesce(F.sum("words"), F.lit(0))).first()
    even = 1 / (vocabulary + 1)

    def seated_again(told: DataFrame, guests: float, spare: float, sweep: int) -> DataFrame:
        def run(pairs: pa.Table, told: pa.Table) -> pa.Table:
            row, told = pairs.to_pylist()[0], told.sort_by("teller")
            if not told.num_rows:
                return pairs
            names, first, second = (unpack(row[x], kind) for x, kind in (("names", np.uint64), ("first", np.int32), ("second", np.int32)))
            filled, sent, rooms = (_joined(told, x, np.int64) for x in ("tables", "sent", "rooms"))
            p = (sent - seating.parent_discount * filled) / (seating.parent_strength + guests) + spare * even
            new = seating.strength + seating.discount * rooms
            chosen = seat(unpack(row["customers"], np.int64), p[second] * new[first], seating.discount, noise(names[first], names[second], sweep=sweep))
            return pairs.set_column(pairs.column_names.index("tables"), "tables", pa.array([pack(chosen)], pa.binary()))

        return repeated.groupBy("bucket").cogroup(told.groupBy("bucket")).applyInArrow(run, _fields(PACKED))

    parent_tables = float(vocabulary)
    parents, samples = [], []
    for sweep in range(seating.sweeps):
        opening = (seating.parent_strength + seating.parent_discount * parent_tables) * even
        told = tables.save(_parent(words, _asked(repeated, buckets), opening, seating.parent_discount, sweep), f"parent-{sweep}")
        guests, parent_tables = (float(x or 0) for x in told.agg(F.sum("guests"), F.sum("filled")).first())
        spare = (seating.parent_strength + seating.parent_discount * parent_tables) / (seating.parent_strength + guests)
        if sweep >= seating.sweeps - seating.averaged:
            sample = F.lit(len(parents)).alias("sample")
            parents.append((guests, spare))
            named = [] if samples else ["names"]
            samples.append(told.where("names is not null").select("bucket", sample, *named, "tables", "sent", "rooms"))
            samples.append(repeated.select("bucket", sample, *named, *(["first", "second"] if named else []), "tables"))
        if sweep < seating.sweeps - 1:
            repeated = tables.save(seated_again(told.where(F.col("bucket") < buckets.number), guests, spare, sweep), f"sweep-{sweep}")

    seated = tables.save(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), samples), "seated")
    tables.drop("counted", *(f"{kind}-{i}" for i in range(seating.sweeps) for kind in ("sweep", "parent")))
    return seated, Model(seating, total, vocabulary, parents)


def _in_blocks(pairs: PairCounts, seating: Seating, result: Callable[[pa.Table, Block, tuple[np.ndarray, ...]], pa.Table], fields: str) -> tuple[DataFrame, int]:
    """``result`` of each block, given its row, its words and pairs and what the model predicts for them; and the number of training words."""
    seated, model = _sweeps(pairs, seating)
    buckets, samples = pairs.buckets, range(len(model.parents))

    def answer(messages: pa.Table, known: pa.Table) -> pa.Table:
        asked = [unpack(x, np.uint64) for x in messages.column("hashes").to_pylist()]
        ends = np.cumsum([len(x) for x in asked])[:-1]
        hashes = np.concatenate(asked)
        one, which = distinct(hashes)
        hashes = hashes[one]
        customers = np.bincount(which, _joined(messages, "counts", np.int64)).astype(np.int64)
        # Pairs that do not repeat have a table for their one customer.
        tables = [np.minimum(customers, 1) for _ in samples]
        sent, rooms = ([np.zeros_like(customers) for _ in samples] for _ in range(2))
        single = messages.column("bucket")[0].as_py() >= buckets.number
        for row in known.sort_by("sample").to_pylist():
            if row["sample"] == 0:
                names = unpack(row["names"], np.uint64)
                before, word = (np.full(len(names), ALONE, np.uint64), names) if single else (names[unpack(row[x], np.int32)] for x in ("first", "second"))
                place = np.searchsorted(hashes, pair_hash(before, word))
            for values, name in ((tables, "tables"), (sent, "sent"), (rooms, "rooms"))[: 3 if single else 1]:
                values[row["sample"]][place] = unpack(row[name], np.int64)
        answers = [[pack(x) for x in np.split(values[which], ends)] for values in (customers, *tables, *(sent + rooms if single else []))]
        return pa.table({"block": messages.column("block"), "bucket": messages.column("bucket"), "answers": pa.array(list(zip(*answers, strict=True)), pa.list_(pa.binary()))})

    asked = _sent(pairs.blocks, buckets, Block.questions, ["hashes", "counts"]).groupBy("bucket").cogroup(seated.groupBy("bucket"))
    answered = pairs.tables.save(asked.applyInArrow(answer, "block long, bucket long, answers array<binary>"), "answers")
    pairs.tables.drop("seated")

    def run(texts: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(texts.select(["sizes", "train", "vocabulary", "tokens"]).to_pylist()[0], buckets)
        rows, order = answers.sort_by("bucket").column("answers").to_pylist(), block.order()[0]

        def values(column: int) -> np.ndarray:
            """Of all words and pairs, or of words alone, whose buckets come last."""
            found = np.concatenate([unpack(r[column], np.int64) for r in rows if column < len(r)])
            out = np.empty(len(found), np.int64)
            out[order[len(order) - len(found) :]] = found
            return out

        return result(texts, block, model.predict(block, values))

    return pairs.blocks.drop("n", "often").groupBy("block").cogroup(answered.groupBy("block")).applyInArrow(run, fields), model.total


def predict_pairs(pairs: PairCounts, seating: Seating = Seating()) -> tuple[DataFrame, int]:
    """``before, word, seen, base, logp`` for every pair, and the number of training words.

    ``seen`` tells if training texts hold the word, ``base`` is its log10 probability by count plus
    one, and ``logp`` the model's log10 probability after the word before.
    """

    def result(_: pa.Table, block: Block, predicted: tuple[np.ndarray, ...]) -> pa.Table:
        seen, base, logp = predicted
        before, word = (block.vocabulary[x].view(np.int64) for x in (block.first, block.second))
        return pa.table({"before": before, "word": word, "seen": seen[block.second], "base": base[block.second], "logp": logp})

    rows, total = _in_blocks(pairs, seating, result, "before long, word long, seen boolean, base double, logp double")
    return rows.dropDuplicates(["before", "word"]), total


def score_texts(docs: DataFrame, train: Column, seating: Seating = Seating()) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` for each row of ``docs``.

    The model learns from the rows for which ``train`` is true. The perplexity of a text is
    ``10 ** (-score / n_tokens)``.
    """
    kind = dict(docs.dtypes)["doc_id"]

    def result(texts: pa.Table, block: Block, predicted: tuple[np.ndarray, ...]) -> pa.Table:
        seen, base, logp = predicted
        starts = np.cumsum(block.sizes - 1) - (block.sizes - 1)
        known, base, score = (np.add.reduceat(x, starts) for x in (seen[block.word_of].astype(np.int64), base[block.word_of], logp[block.pair_of]))
        ids = texts.column("ids").combine_chunks().flatten()
        return pa.table({"doc_id": ids, "n_tokens": block.sizes - 1, "n_known": known, "base_score": base, "score": score})

    counted = count_pairs(docs.select("doc_id", "text", F.coalesce(train, F.lit(False)).alias("train")))
    scores, total = _in_blocks(counted, seating, result, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scores.select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
