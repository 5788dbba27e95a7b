"""Pack whole documents into as few training sequences as possible.

Documents are encoded once and cut only if they are longer than a sequence.  Pieces of
the same length are interchangeable, so the packing is decided on their counts: a table
with one row per length, however many documents there are.  First come Martello and
Toth's dominance rules: a small set of pieces that is at least as good as any other
way to fill a sequence around its largest one is fixed for good.  Best fit packs what
is left, longest pieces first.  The result says how many sequences have which content,
and every piece finds its place by its number among those of its length.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from eventide.llm.byte_pairs import text_groups
from eventide.session import broadcast_if_small
from eventide.sources import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
CAPACITY = 4096  # tokens of a sequence
END_ID = 1
KNOWN_BYTES = 192 << 20  # of words and ids that a worker remembers
CLOSING_MARKS = b".,;:!?\"#$%&*()"
LATIN_END = 0x250  # the first code point after the Latin letters with accents

PIECES_TYPE = "array<struct<piece:int,start:bigint,length:bigint,ids:binary>>"
_PIECE = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])

Filling = tuple[tuple[int, int], ...]  # lengths in one sequence, each with its number of pieces


class PartIds(dict[bytes, bytes]):
    """The ids of letters or marks that stand alone, as little-endian 32-bit integers, encoded when first looked up.

    Latin letters go straight to the model, because they are normalised alike whatever stands beside them.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer, self.model = tokenizer, tokenizer.model
        self.letters = {}  # what the model reads for each
        for letter in filter(str.isalpha, map(chr, range(LATIN_END))):
            small = tokenizer.normalizer.normalize_str(letter)
            if len(small) == 1 and small.isalpha():
                self.letters[ord(letter)] = "".join(part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(small))
        self.is_latin = re.compile(f"[{''.join(map(chr, self.letters))}]+").fullmatch

    def __missing__(self, part: bytes) -> bytes:
        text = part.decode()
        if self.is_latin(text):
            ids = [token.id for token in self.model.tokenize(text.translate(self.letters))]
        else:
            ids = self.tokenizer.encode(text, add_special_tokens=False).ids
        self[part] = found = pack(f"<{len(ids)}I", *ids)
        return found


class WordEncoder(dict[bytes, bytes]):
    """The ids of words, each encoded when it is first looked up.

    The tokenizer cuts texts at white space before anything else, so a text's ids are
    those of its words.  It also cuts between letters and the marks after them, and
    reads capitals as small letters, so ``End.`` needs only ``end`` and ``.``.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        self.parts = PartIds(tokenizer)
        self.size = 0

    def __missing__(self, word: bytes) -> bytes:
        stem = word.rstrip(CLOSING_MARKS)
        if stem.isalpha():  # ASCII letters
            ids = self.parts[stem.lower()]
        elif stem.decode().lower().isalpha():
            ids = self.parts[stem]
        else:
            stem, ids = word, self.parts[word]
        if len(stem) < len(word):
            ids += self.parts[word[len(stem) :]]
        self[word] = ids
        self.size += 200 + 5 * len(word)
        return ids

    def encode_batch(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if self.size > KNOWN_BYTES:
            self.clear()
            self.parts.clear()
            self.size = 0
        return [b"".join(map(self.__getitem__, text.encode().split())) for text in texts]


_ENCODERS: dict[str, WordEncoder] = {}


def cut_documents(
    docs: DataFrame,
    text_col: str = "text",
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    tokenizer_file: str | None = None,
    piece_col: str = "piece",
) -> DataFrame:
    """Encode whole texts, end each with ``end_id``, and return a row for each piece of ``capacity`` tokens.

    ``piece_col`` replaces a column of the same name and holds the ``piece``'s number in
    its document, its ``start`` (tokens before it), ``length`` and ``ids`` (little-endian
    32-bit integers).  Null and empty texts are one piece that holds the end token.
    ``tokenizer_file`` defaults to the word tokenizer in the folder TOKENIZER_DIR.
    """
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    docs.sparkSession.sparkContext.addFile(path)
    name, end, width = os.path.basename(path), np.array([end_id], "<u4").tobytes(), 4 * capacity

    def cut(texts: pa.Array) -> pa.Array:
        if name not in _ENCODERS:
            _ENCODERS[name] = WordEncoder(SparkFiles.get(name))
        pieces, sizes = [], [0]
        for group in text_groups(texts):
            for ids in _ENCODERS[name].encode_batch(group):
                ids += end
                parts = [ids[at : at + width] for at in range(0, len(ids), width)]
                pieces += [(i, i * capacity, len(part) // 4, part) for i, part in enumerate(parts)]
                sizes.append(len(parts))
        columns = list(zip(*pieces)) if pieces else [[]] * 4
        arrays = [pa.array(c, f.type) for c, f in zip(columns, _PIECE)]
        return pa.ListArray.from_arrays(np.cumsum(sizes).astype(np.int32), pa.StructArray.from_arrays(arrays, fields=list(_PIECE)))

    # Nondeterministic: the optimizer would otherwise encode a second time to look for empty arrays.
    pieces = F.arrow_udf(cut, PIECES_TYPE).asNondeterministic()(F.col(f"`{text_col}`").cast("string"))
    others = [F.col(f"`{c}`") for c in docs.columns if c != piece_col]
    return docs.select(*others, pieces.alias(piece_col)).withColumn(piece_col, F.explode(piece_col))


class Lengths:
    """How many pieces of each length are left to pack."""

    def __init__(self, counts: dict[int, int]) -> None:
        self.left = Counter({length: n for length, n in counts.items() if n})
        self.sorted = sorted(self.left)

    def take(self, filling: list[int], times: int) -> None:
        for length in filling:
            self.left[length] -= times
            if not self.left[length]:
                del self.left[length]
                self.sorted.remove(length)

    def largest(self, room: int, without: list[int]) -> int | None:
        """The largest length up to ``room`` of which a piece is left beside those in ``without``."""
        for at in range(bisect_right(self.sorted, room) - 1, -1, -1):
            if self.left[self.sorted[at]] > without.count(self.sorted[at]):
                return self.sorted[at]
        return None

    def smallest(self, n: int, without: int) -> int:
        """Total of the ``n`` smallest pieces, one of length ``without`` apart; more than any sum if there are fewer."""
        total = 0
        for length in self.sorted:
            found = min(n, self.left[length] - (length == without))
            total, n = total + found * length, n - found
            if not n:
                return total
        return 2**62


def dominating_set(lengths: Lengths, length: int, capacity: int) -> list[int] | None:
    """Pieces that fill a sequence with one of ``length`` at least as well as any others, if that is certain.

    Any packing stays as good if it is changed to hold this set, because whatever
    stood beside the piece fits into the places that the set's pieces leave.
    """
    room = capacity - length
    if lengths.smallest(1, length) > room:
        return [length]  # nothing fits beside it
    second = lengths.largest(room, [length])
    if second == room or lengths.smallest(2, length) > room:
        return [length, second]  # full, or only one piece fits and this is the largest
    if lengths.smallest(3, length) <= room:
        return None
    third = lengths.largest(room - second, [length, second])
    if third is None:
        return None
    # Two others at most: one of them is no longer than `third` unless two longer ones fit.
    above = bisect_right(lengths.sorted, third)
    if above == len(lengths.sorted) or 2 * lengths.sorted[above] > room:
        return [length, second, third]
    return None


def fix_dominating_sets(lengths: Lengths, capacity: int) -> Counter[Filling]:
    """Take out sets that some best packing holds, until there is none that the rules can tell."""
    fixed, changed = Counter(), True
    while changed:
        changed = False
        for length in reversed(lengths.sorted.copy()):
            while lengths.left[length] and (found := dominating_set(lengths, length, capacity)):
                alike = Counter(found)
                times = min(lengths.left[size] // n for size, n in alike.items())
                fixed[tuple(alike.items())] += times
                lengths.take(found, times)
                changed = True
    return fixed


def best_fit(lengths: Lengths, capacity: int) -> Counter[Filling]:
    """Put each piece, longest first, where it leaves the least room; sequences with equal content move together."""
    open_by_room: dict[int, list[tuple[Filling, int]]] = {}
    rooms: list[int] = []

    def put_back(room: int, filling: Filling, times: int) -> None:
        if times:
            if room not in open_by_room:
                open_by_room[room] = []
                insort(rooms, room)
            open_by_room[room].append((filling, times))

    for length in reversed(lengths.sorted):
        left = lengths.left[length]
        while left:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                room = rooms[at]
                filling, times = open_by_room[room].pop()
                if not open_by_room[room]:
                    del open_by_room[room], rooms[at]
            else:
                room, filling, times = capacity, (), left
            each = room // length
            full, rest = min(times, left // each), 0
            if full < times:
                rest = left - full * each
                if filling:  # otherwise they were never opened
                    put_back(room, filling, times - full - (rest > 0))
            put_back(room - each * length, (*filling, (length, each)), full)
            put_back(room - rest * length, (*filling, (length, rest)), int(rest > 0))
            left -= full * each + rest
    plan = Counter()
    for filling, times in (sequences for group in open_by_room.values() for sequences in group):
        plan[filling] += times
    return plan


def plan_sequences(counts: dict[int, int], capacity: int = CAPACITY) -> Counter[Filling]:
    """How many sequences hold which lengths, for pieces counted by length."""
    lengths = Lengths(counts)
    return fix_dominating_sets(lengths, capacity) + best_fit(lengths, capacity)


def slots(plan: Counter[Filling]) -> np.ndarray:
    """Where the pieces of each length go: rows of length, first number, pieces a sequence, first sequence, offset."""
    taken, rows, sequence = Counter(), [], 0
    for filling, times in plan.items():
        offset = 0
        for length, each in filling:
            rows.append((length, taken[length], each, sequence, offset))
            taken[length] += times * each
            offset += length * each
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def pack_pieces(pieces: DataFrame, length: Column, capacity: int = CAPACITY, place_col: str = "place") -> DataFrame:
    """Add the place of every piece: a struct of ``sequence_id`` (from 0) and ``offset``.

    Offsets in a sequence have no gaps.  A length must be from 1 to ``capacity``.
    Repeated rows get a place each; ``place_col`` replaces a column of the same name.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in pieces.columns if c != place_col]).alias("row")
    # Numbers hold only once they are written: a second run may deal the rows otherwise.
    rows = pieces.select(row, length.cast("bigint").alias("length"), F.monotonically_increasing_id().alias("at")).checkpoint()
    rows = rows.withColumn("task", F.shiftright("at", 33))
    counts = rows.groupBy("task", "length").agg(F.count("*").alias("n"))
    # One row per length: no more than a sequence has tokens.
    plan = slots(plan_sequences({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity))
    keys = (plan[:, 0] << 42) + plan[:, 1]

    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        lengths, numbers = lengths.to_numpy(), numbers.to_numpy()
        _, first, each, sequence, offset = plan[np.searchsorted(keys, (lengths << 42) + numbers, "right") - 1].T
        at, beside = np.divmod(numbers - first, each)
        return pa.StructArray.from_arrays([pa.array(sequence + at), pa.array(offset + beside * lengths)], ["sequence_id", "offset"])

    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    among = Window.partitionBy("task", "length").orderBy("at")
    numbered = rows.withColumn("number", F.row_number().over(among) - 1).join(broadcast_if_small(firsts), ["task", "length"])
    found = F.arrow_udf(place, "struct<sequence_id:bigint,offset:bigint>")("length", F.col("first") + F.col("number"))
    return numbered.select("row.*", found.alias(place_col))


def join_sequences(packed: DataFrame, piece_col: str = "piece", place_col: str = "place") -> DataFrame:
    """The token ids of every sequence, ``sequence_id`` and ``ids``, from packed pieces that kept theirs."""
    part = F.struct(F.col(f"{place_col}.offset").alias("offset"), F.col(f"{piece_col}.ids").alias("ids"))
    parts = packed.groupBy(F.col(f"{place_col}.sequence_id").alias("sequence_id")).agg(F.array_sort(F.collect_list(part)).alias("parts"))
    return parts.select("sequence_id", F.aggregate("parts", F.expr("X''"), lambda ids, p: F.concat(ids, p["ids"])).alias("ids"))


def document_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document stands in the packed sequences."""
    pieces = cut_documents(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", "piece.piece", "piece.start", "piece.length", F.crc32("piece.ids").alias("ids_crc32")
    )
    return pack_pieces(pieces, F.col("length")).select("doc_id", "piece", "start", "length", "ids_crc32", "place.*")
