"""A hierarchical Pitman-Yor language model over words, for perplexity.

Every word has a Chinese restaurant, whose customers are the words that followed
it.  A customer joins a table of the same word or opens one, and every table sends
one customer to the restaurant that all contexts share; there, a table is a word.

Gibbs sampling seats the customers of one word in one restaurant anew, given all
others, sweep after sweep.  A single customer always has one table, so sweeps only
pass over pairs of words seen more than once.  Predictive probabilities are averaged
over the last sweeps.  A word never seen in training is one event: the shared
restaurant opening a table.

A corpus has many times more tokens and pairs than texts, so none of them becomes a
row.  Tasks exchange packed arrays instead, of three kinds:

* texts: the tokens of some millions of words' worth of whole texts;
* parts: the pairs of a share of the contexts; those of a frequent context are spread;
* desks: the sums of a share of the words, over all texts or parts.

Words are numbered by falling frequency, so most numbers are small.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.packed_arrays import deal, pack, pack_rising, unpack, unpack_rising
from eventide.llm.words import WordBlock, mix, word_blocks
from eventide.sources import read_table

DISCOUNT, STRENGTH = 0.6, 5.0
ROOT_DISCOUNT, ROOT_STRENGTH = 0.5, 5.0
BURN_IN, SAMPLES = 1, 3
SINGLE_SEATS = 16  # further customers arrive in groups of a tenth of those seated
TEXTS_TOKENS = 1 << 20  # tokens that are packed together
PART_BYTES = 1 << 21  # a part of less text isn't worth a task

_END = np.uint64(0x5DEECE66D0000000)
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)
TEXTS_COLUMNS = ["words", "tokens", "lengths", "held_out", "ids", "no_id"]


@dataclass
class Totals:
    """Numbers of the whole model: training tokens, their different words, and tables after each sweep."""

    tokens: int
    words: int
    parts: int
    desks: int
    tables: list[int]

    def root(self, sweep: int, seated: np.ndarray) -> np.ndarray:
        """Probability of words with ``seated`` customers in the shared restaurant; of any unseen word, if 0."""
        new = ROOT_STRENGTH + ROOT_DISCOUNT * self.words
        return np.where(seated > 0, seated - ROOT_DISCOUNT, new) / (ROOT_STRENGTH + self.tables[sweep])

    def root_without(self, sweep: int, seated: np.ndarray, own: np.ndarray) -> np.ndarray:
        """The same for known words while ``own`` of their customers are away; if all are, it is any word not seated."""
        new = (ROOT_STRENGTH + ROOT_DISCOUNT * self.words) / (self.words + 1)
        return np.where(seated > own, seated - own - ROOT_DISCOUNT, new) / (ROOT_STRENGTH + self.tables[sweep] - own)


def tokens_of(block: WordBlock) -> np.ndarray:
    """Hashes of a block's words, with one end token after each text."""
    return np.insert(block.hashes, block.first[1:], _END)


def pair_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of tokens with the word before, and of that word; an end token comes before the first.

    A pair's key is its word's hash xor the key of the word before.
    """
    context = mix(np.concatenate([[_END], words[:-1]]))
    return words ^ context, context


def word_pairs(block: WordBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokens of a block as pairs with the word before, that word's key, and their text's number."""
    return *pair_keys(tokens_of(block)), np.repeat(np.arange(len(block)), np.diff(block.first) + 1)


def pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack ids, whether they are held out, and texts; each row has millions of tokens."""
    key, size, blocks = TaskContext.get().partitionId(), 0, []

    def packed() -> pa.RecordBatch:
        tokens, lengths, held_out, ids, no_id = map(np.concatenate, zip(*blocks))
        words, tokens, n = np.unique(tokens, return_inverse=True, return_counts=True)
        order = np.argsort(-n, kind="stable")
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        columns = words[order], place[tokens], lengths, held_out, ids, no_id
        return pa.record_batch([pa.array([key]), *[pa.array([pack(c)], pa.binary()) for c in columns]], ["key", *TEXTS_COLUMNS])

    for batch in batches:
        ids, held_out = batch.column(0), batch.column(1).to_numpy(zero_copy_only=False)
        ids, no_id = ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False)
        for block in word_blocks(batch.column(2), lower=True):
            rows = slice(block.row, block.row + len(block))
            blocks.append((tokens_of(block), np.diff(block.first) + 1, held_out[rows], ids[rows], no_id[rows]))
            size += len(blocks[-1][0])
            if size >= TEXTS_TOKENS:
                yield packed()
                key, size, blocks = key + (1 << 32), 0, []
    if blocks:
        yield packed()


def same(key: int) -> int:
    """Messages go to the partition of their key's number."""
    return key


def by_key(work: Callable[..., Iterator], **settings: object) -> Callable[[Iterator], Iterator]:
    """Calls ``work`` with each key of a partition and the messages that it got."""

    def run(rows: Iterator) -> Iterator:
        found: dict[int, list] = {}
        for key, message in rows:
            found.setdefault(key, []).append(message)
        for key in list(found):
            yield from work(key, found.pop(key), **settings)

    return run


def kind(messages: list[tuple], name: str) -> list[tuple]:
    return [m[1:] for m in messages if m[0] == name]


class Texts:
    """Unpacked texts; ``tokens`` are places in ``words``, and the last one is an end."""

    def __init__(self, messages: list[tuple]):
        ((words, tokens, lengths, held_out, self._ids, self._no_id),) = kind(messages, "texts")
        self.words, self.tokens = unpack(words).view(np.uint64), unpack(tokens).astype(np.int32)
        self.lengths, self.held_out = unpack(lengths), unpack(held_out).astype(bool)

    def ids(self) -> list[int | None]:
        return [None if no_id else i for i, no_id in zip(unpack(self._ids).tolist(), unpack(self._no_id).tolist())]

    def trained(self) -> np.ndarray:
        """Which tokens are learnt from."""
        return np.repeat(~self.held_out, self.lengths)


class NumberedTexts(Texts):
    """Texts whose words have their numbers and training counts."""

    def __init__(self, messages: list[tuple], totals: Totals):
        super().__init__(messages)
        self.number, self.seen = np.zeros(len(self.words), np.uint64), np.zeros(len(self.words), np.int64)
        dealt = deal(self.words % np.uint64(totals.desks), totals.desks)
        for desk, number, seen in kind(messages, "numbers"):
            self.number[dealt[desk]], self.seen[dealt[desk]] = unpack(number), unpack(seen)


class PairedTexts(NumberedTexts):
    """Texts with their different pairs in order; ``pair`` has the place there of each token's pair."""

    def __init__(self, messages: list[tuple], totals: Totals):
        super().__init__(messages, totals)
        before = np.concatenate([self.tokens[-1:], self.tokens[:-1]])
        self.pairs, first, self.pair = np.unique(self.number[before] << _HALF | self.number[self.tokens], return_index=True, return_inverse=True)
        self.context, self.word = before[first], self.tokens[first]
        # Contexts with over a quarter of a part's tokens are spread over all parts.
        spread = self.seen[self.context] * 4 * totals.parts > totals.tokens
        part = mix(np.where(spread, self.pairs, self.pairs >> _HALF)) % np.uint64(totals.parts)
        self.dealt = deal(part, totals.parts)


def count_words(row: tuple, desks: int) -> Iterator[tuple]:
    """Ask for the numbers of the words of some texts."""
    texts = Texts([row[1]])
    n = np.bincount(texts.tokens, texts.trained(), len(texts.words)).astype(np.int64)
    for desk, at in enumerate(deal(texts.words % np.uint64(desks), desks)):
        if len(at):
            yield desk, (row[0], pack(texts.words[at]), pack(n[at]))


def add_words(messages: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Counts of the different words of a desk, and the place there of each word asked for."""
    _, place = np.unique(np.concatenate([unpack(words) for _, words, _ in messages]), return_inverse=True)
    return np.bincount(place, np.concatenate([unpack(n) for *_, n in messages])).astype(np.int64), place


def word_totals(desk: int, messages: list[tuple]) -> Iterator[np.ndarray]:
    """Training tokens of a desk's words, and how many of the words have any."""
    seen, _ = add_words(messages)
    yield np.array([seen.sum(), np.count_nonzero(seen)])


def number_words(desk: int, messages: list[tuple], desks: int) -> Iterator[tuple]:
    """Number the words of a desk by falling frequency, in steps of the number of desks."""
    seen, place = add_words(messages)
    if len(seen) * desks > 1 << 32:
        raise OverflowError("more than 2**32 different words")
    number = np.empty(len(seen), np.int64)
    number[np.argsort(-seen, kind="stable")] = np.arange(len(seen)) * desks + desk
    end = 0
    for texts, words, _ in messages:
        start, end = end, end + len(unpack(words))
        yield texts, ("numbers", desk, pack(number[place[start:end]]), pack(seen[place[start:end]]))


def deal_pairs(key: int, messages: list[tuple], totals: Totals) -> Iterator[tuple]:
    """Send the pairs of some texts to their parts; those only held out count 0."""
    texts = PairedTexts(messages, totals)
    n = np.bincount(texts.pair, texts.trained()).astype(np.int64)
    for part, at in enumerate(texts.dealt):
        if len(at):
            yield part, ("pairs", key, pack_rising(texts.pairs[at]), pack(n[at]))


def add_pairs(messages: list[tuple]) -> tuple[np.ndarray, np.ndarray, list[tuple[int, np.ndarray]]]:
    """Different pairs of a part, their counts, and the places there of the pairs of each texts."""
    found = [(key, unpack_rising(pairs), unpack(n)) for key, pairs, n in kind(messages, "pairs")]
    pairs, place = np.unique(np.concatenate([p for _, p, _ in found]), return_inverse=True)
    n = np.bincount(place, np.concatenate([n for *_, n in found])).astype(np.int64)
    return pairs, n, list(zip([key for key, *_ in found], np.split(place, np.cumsum([len(p) for _, p, _ in found])[:-1])))


def restaurants(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys under which desks add up tables, and the places there of each pair's word, then of its context."""
    two = np.uint64(2)
    return np.unique(np.concatenate([(pairs & _LOW) * two, (pairs >> _HALF) * two + np.uint64(1)]), return_inverse=True)


def to_desks(sender: int | None, keys: np.ndarray, values: list[np.ndarray], desks: int) -> Iterator[tuple]:
    """Add values to the sums of keys; a sender is told the sums."""
    for desk, at in enumerate(deal(keys % np.uint64(desks), desks)):
        if len(at):
            yield desk, (sender, pack_rising(keys[at]), [pack(v[at]) for v in values])


def add_up(desk: int, messages: list[tuple]) -> Iterator[tuple]:
    """Tell senders the sums of their keys; a message with one value counts in every sample."""
    keys = [unpack_rising(m[1]) for m in messages]
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    ends = np.cumsum([len(k) for k in keys])
    sums = np.zeros((max(len(m[2]) for m in messages), len(distinct)), np.int64)
    for (_, _, values), end, k in zip(messages, ends, keys):
        for sample in range(len(sums) if values else 0):
            sums[sample, place[end - len(k) : end]] += unpack(values[min(sample, len(values) - 1)])
    for (sender, *_), end, k in zip(messages, ends, keys):
        if sender is not None:
            yield sender, ("sums", desk, [pack(s[place[end - len(k) : end]]) for s in sums])


def told(messages: list[tuple], keys: np.ndarray, desks: int) -> np.ndarray:
    """The sums of ``keys``, a row for each sample."""
    dealt, found = deal(keys % np.uint64(desks), desks), kind(messages, "sums")
    sums = np.zeros((len(found[0][1]) if found else 1, len(keys)), np.int64)
    for desk, values in found:
        for sample, value in enumerate(values):
            sums[sample, dealt[desk]] = unpack(value)
    return sums


def first_tables(part: int, messages: list[tuple], desks: int) -> Iterator[tuple]:
    """One table for each pair."""
    pairs, n, _ = add_pairs(messages)
    keys, place = restaurants(pairs[n > 0])
    yield from to_desks(None, keys, [np.bincount(place, minlength=len(keys))], desks)


def first_cells(part: int, messages: list[tuple]) -> Iterator[tuple]:
    """The number of a part's pairs, and those seen more than once with their further tables."""
    pairs, n, _ = add_pairs(messages)
    more = n > 1
    yield part, ("cells", int(np.count_nonzero(n)), pack_rising(pairs[more]), pack(n[more]), [pack(np.zeros(more.sum(), np.int64))])


def further_tables(part: int, messages: list[tuple], desks: int, samples: int) -> Iterator[tuple]:
    """Tables of a part beyond the first of each pair, after the last sweep or the last few."""
    ((_, pairs, _, further),) = kind(messages, "cells")
    keys, place = restaurants(unpack_rising(pairs))
    values = [np.bincount(place, np.tile(unpack(f), 2), len(keys)).astype(np.int64) for f in further[-samples:]]
    yield from to_desks(part if samples == 1 else None, keys, values, desks)


def seat(customers: np.ndarray, new: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Seat the customers of a word one after another; the tables they end up with.

    ``new`` is the weight of opening a table, beside the customers seated.
    """
    tables = np.minimum(customers, 1)
    going, seated = np.flatnonzero(customers > 1), 1
    while len(going):
        arriving = np.minimum(1 if seated < SINGLE_SEATS else seated // 10, customers[going] - seated)
        weight = new[going]
        chance = weight / (np.maximum(seated - DISCOUNT * tables[going], 0) + weight)
        tables[going] += draw.binomial(arriving, chance)
        seated += 1 if seated < SINGLE_SEATS else seated // 10
        going = going[customers[going] > seated]
    return tables


def reseat(part: int, messages: list[tuple], totals: Totals, seed: int) -> Iterator[tuple]:
    """Seat the customers of a part's pairs anew, given all others."""
    ((known, packed, n, further),) = kind(messages, "cells")
    sweep = len(totals.tables) - 1
    keys, place = restaurants(unpack_rising(packed))
    word, context = told(messages, keys, totals.desks)[0][place].reshape(2, -1)
    # A pair's own tables are cleared before its customers are seated anew.
    own = unpack(further[-1]) + 1
    new = (STRENGTH + DISCOUNT * (context - own)) * totals.root_without(sweep, word, own)
    tables = seat(unpack(n), new, np.random.default_rng([seed, sweep, part]))
    yield part, ("cells", known, packed, n, [*further, pack(tables - 1)][-SAMPLES:])


def own_tables(part: int, messages: list[tuple]) -> Iterator[tuple]:
    """Tell texts how often their pairs were seen, and the sum of their further tables over the samples."""
    if not kind(messages, "pairs"):
        return
    pairs, n, texts = add_pairs(messages)
    further = np.zeros(len(n), np.int64)
    further[n > 1] = sum(unpack(f) for f in kind(messages, "cells")[0][3])
    for key, place in texts:
        yield key, ("own", part, pack(n[place]), pack(further[place]))


@dataclass
class PairCounts:
    """Packed texts with the numbers of their words, and the counts of their pairs by part."""

    texts: RDD
    pairs: RDD
    totals: Totals


def pair_counts(docs: DataFrame) -> PairCounts:
    """Count the pairs in ``text`` where ``held_out`` is false; those only held out get 0.

    Texts keep their ``doc_id``, if there is one.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = min(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // PART_BYTES + 1)
    desks = min(parts, int(10 * parts**0.5))  # fewer than parts, so that messages stay long
    doc_id = F.col("doc_id") if "doc_id" in docs.columns else F.lit(None).cast("bigint")
    schema = ", ".join(["key long", *[f"{c} binary" for c in TEXTS_COLUMNS]])
    rows = docs.select(doc_id, "held_out", "text").mapInArrow(pack_texts, schema).rdd
    texts = rows.map(lambda row: (row[0], ("texts", *row[1:]))).partitionBy(parts, same)
    words = texts.flatMap(lambda row: count_words(row, desks)).partitionBy(desks, same)
    trained, different = map(int, words.mapPartitions(by_key(word_totals)).fold(np.zeros(2, np.int64), np.add))
    totals = Totals(trained, different, parts, desks, [])
    numbers = words.mapPartitions(by_key(number_words, desks=desks)).partitionBy(parts, same)
    texts = texts.union(numbers)
    return PairCounts(texts, texts.mapPartitions(by_key(deal_pairs, totals=totals)).partitionBy(parts, same), totals)


def learn(counts: PairCounts, seed: int) -> tuple[RDD, Totals]:
    """Seat all customers, and tell the texts what the probabilities of their pairs are made of."""
    pairs, totals = counts.pairs, counts.totals
    desks, parts = totals.desks, totals.parts
    first = pairs.mapPartitions(by_key(first_tables, desks=desks)).partitionBy(desks, same)
    cells = pairs.mapPartitions(by_key(first_cells), True).persist(StorageLevel.MEMORY_AND_DISK)
    totals = replace(totals, tables=[cells.map(lambda row: row[1][1]).sum()])
    for _ in range(BURN_IN + SAMPLES):
        tables = cells.mapPartitions(by_key(further_tables, desks=desks, samples=1)).partitionBy(desks, same)
        sums = first.union(tables).mapPartitions(by_key(add_up)).partitionBy(parts, same)
        seated = cells.union(sums).mapPartitions(by_key(reseat, totals=totals, seed=seed), True).persist(StorageLevel.MEMORY_AND_DISK)
        further = seated.map(lambda row: int(unpack(row[1][4][-1]).sum())).sum()
        totals = replace(totals, tables=[*totals.tables, totals.tables[0] + further])
        cells.unpersist()
        cells = seated
    tables = cells.mapPartitions(by_key(further_tables, desks=desks, samples=SAMPLES)).partitionBy(desks, same)
    asked = counts.texts.mapPartitions(by_key(ask_tables, totals=totals)).partitionBy(desks, same)
    sums = first.union(tables).union(asked).mapPartitions(by_key(add_up)).partitionBy(parts, same)
    own = pairs.union(cells).mapPartitions(by_key(own_tables)).partitionBy(parts, same)
    return counts.texts.union(sums).union(own), totals


def ask_tables(key: int, messages: list[tuple], totals: Totals) -> Iterator[tuple]:
    """Ask for the tables of each word of some texts, as a word and as a context."""
    number = NumberedTexts(messages, totals).number
    return to_desks(key, restaurants(number << _HALF | number)[0], [], totals.desks)


def log_p(texts: PairedTexts, messages: list[tuple], totals: Totals) -> np.ndarray:
    """Logarithms to base 10 of the probabilities of the different pairs of some texts."""
    n, further = np.zeros((2, len(texts.pairs)), np.int64)
    for part, *values in kind(messages, "own"):
        n[texts.dealt[part]], further[texts.dealt[part]] = map(unpack, values)
    p = np.where(n > 0, n - DISCOUNT * (1 + further / SAMPLES), 0)
    keys, place = restaurants(texts.number << _HALF | texts.number)
    for sweep, sums in enumerate(told(messages, keys, totals.desks), BURN_IN + 1):
        word, context = sums[place].reshape(2, -1)
        p += (STRENGTH + DISCOUNT * context[texts.context]) * totals.root(sweep, word)[texts.word] / SAMPLES
    return np.log10(p / (STRENGTH + texts.seen[texts.context]))


def list_pairs(key: int, messages: list[tuple], totals: Totals) -> Iterator[tuple]:
    texts = PairedTexts(messages, totals)
    pair = texts.words[texts.word] ^ mix(texts.words[texts.context])
    yield from zip(pair.view(np.int64).tolist(), texts.seen[texts.word].tolist(), log_p(texts, messages, totals).tolist())


def fit(counts: PairCounts, seed: int = 0) -> tuple[DataFrame, Totals]:
    """Learn from the counts, and list each ``pair`` with ``seen`` (its word's count) and ``log_p``.

    Pairs with a count of 0 are given a probability, but don't take part in learning.
    """
    learned, totals = learn(counts, seed)
    rows = learned.mapPartitions(by_key(list_pairs, totals=totals))
    spark = SparkSession.active()
    return spark.createDataFrame(rows, "pair long, seen long, log_p double", verifySchema=False).distinct(), totals


def score_texts(key: int, messages: list[tuple], totals: Totals) -> Iterator[tuple]:
    """A row for each of some texts."""
    texts = PairedTexts(messages, totals)
    starts = np.cumsum(texts.lengths) - texts.lengths
    base = np.log10((texts.seen + 1) / (totals.tokens + totals.words + 1))
    values = (texts.seen > 0).astype(np.int64)[texts.tokens], base[texts.tokens], log_p(texts, messages, totals)[texts.pair]
    known, base, score = (np.add.reduceat(v, starts).tolist() for v in values)
    yield from zip(texts.ids(), texts.lengths.tolist(), known, base, score)


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", seed: int = 0) -> DataFrame:
    """Fit the model to the documents that aren't held out, and score every whole text.

    Returns a row for each input row: ``doc_id``, ``n_tokens`` (words and
    one end), ``n_known`` (seen in training), ``train_tokens``, ``base_score`` (word
    frequencies with one added to each count) and ``score``, both as log10 of
    the text's probability.  Null texts count as empty; A-Z are read as a-z.
    """
    docs = docs.select(
        F.col(f"`{id_col}`").cast("bigint").alias("doc_id"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        F.col(f"`{text_col}`").cast("string").alias("text"),
    )
    learned, totals = learn(pair_counts(docs), seed)
    rows = learned.mapPartitions(by_key(score_texts, totals=totals))
    schema = "doc_id long, n_tokens long, n_known long, base_score double, score double"
    scores = docs.sparkSession.createDataFrame(rows, schema, verifySchema=False)
    return scores.withColumn("train_tokens", F.lit(totals.tokens).cast("bigint"))


def perplexity(scores: DataFrame, score_col: str = "score") -> float | None:
    """Perplexity a token over scored documents; null if there are none."""
    return scores.agg(F.pow(F.lit(10.0), -F.sum(score_col) / F.sum("n_tokens"))).first()[0]


def is_held_out(doc_id: Column) -> Column:
    """About one document in seven, by its id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 7 == 2


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with the model and with plain word frequencies."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_documents(docs, is_held_out(F.col("doc_id")))
    return scored.select(
        "doc_id",
        F.coalesce(is_held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )
