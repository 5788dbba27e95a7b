"""Line-first quality rules: bad lines go, then documents that lost too much text.

Each line is judged by itself.  It goes if it

* neither ends as a sentence does nor holds the end of one (punctuation; in Thai and Lao,
  which don't mark it, the line must have 20 letters),
* is a menu, that is, has two ``|``-like separators or more (navigation),
* is mostly symbols, is all capitals, or repeats an earlier line of its
  document, or holds a phrase of web-page furniture (boilerplate).

A document is kept if enough of its words stand in lines that stayed.  Null
texts count as empty and are not kept; a text without line breaks is one line.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import WordBlock, window_hashes, windows_inside, word_blocks
from eventide.sources import read_table

SYMBOLS = "#*$%&|<>"
# Full stops, question and exclamation marks: Latin, Greek and Cyrillic; Chinese and Japanese;
# Arabic and Urdu; Indic; Armenian; Ethiopic; Khmer; Burmese; Tibetan.
SENTENCE_ENDS = tuple(".!?…:;" "。！？．｡：；" "؟۔" "।॥" "։" "።፧፨" "។៕" "။" "།")
SENTENCE_BREAK = re.compile(r"[.!?]\s|[。！？｡؟۔।॥։።፧។။]")
# Thai and Lao set no mark at the end of a sentence; there, menu entries are told by their length.
UNMARKED_LETTERS = re.compile("[\u0e01-\u0eff]")
MIN_UNMARKED = 20
CLOSERS = "\"'”’»)]」』）"
MENU_SEPARATORS = (" | ", " › ", " » ", " · ", " • ")
# Phrases of web-page furniture rather than of the text itself.
FURNITURE = (
    "all rights reserved",
    "privacy policy",
    "terms of service",
    "terms of use",
    "uses cookies",
    "use of cookies",
    "enable javascript",
    "lorem ipsum",
    "skip to content",
    "skip to main content",
)

MAX_LOST_WORDS = 0.3
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

REPORT_TYPE = (
    "struct<text:string,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,"
    "n_repeat_words:bigint,n_lost_words:bigint>"
)


def reads_as_sentence(line: str) -> bool:
    """Whether a stripped line ends as a sentence does, holds the end of one, or is in a script without such marks."""
    if line.rstrip(CLOSERS).endswith(SENTENCE_ENDS) or SENTENCE_BREAK.search(line):
        return True
    letters = len(UNMARKED_LETTERS.findall(line))
    return letters >= MIN_UNMARKED and 2 * letters > len(line)


def line_passes(line: str) -> bool:
    """Whether a line that has a word reads like prose."""
    line = line.strip()
    if not reads_as_sentence(line):
        return False
    if sum(map(line.count, MENU_SEPARATORS)) >= 2:
        return False
    if len(line) > 10 and line.isupper():
        return False
    if 20 * sum(map(line.count, SYMBOLS)) > len(line):
        return False
    lower = line.lower()
    return not any(phrase in lower for phrase in FURNITURE)


def judge_lines(text: str) -> tuple[str, int, int]:
    """The text without failed lines, its repeated lines, and the words that went."""
    kept, seen, repeated, lost = [], set(), 0, 0
    for line in text.split("\n"):
        words = len(line.encode().split())
        again = words > 0 and line in seen
        repeated += again
        if words:
            seen.add(line)
        if not words or (not again and line_passes(line)):
            kept.append(line)
        else:
            lost += words
    return "\n".join(kept), repeated, lost


def repeated_words(block: WordBlock, size: int = 3) -> np.ndarray:
    """Per text, the words inside runs of ``size`` words that it holds twice or more."""
    owner = block.owner()
    inside = windows_inside(block.first, size)
    at = np.flatnonzero(inside)
    windows = window_hashes(block.hashes, size)[at] ^ (owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(windows)
    same = windows[order][1:] == windows[order][:-1]
    again = np.zeros(len(at), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    covered = np.zeros(len(owner), bool)
    for step in range(size):
        covered[at[again] + step] = True
    return np.bincount(owner[covered], minlength=len(block))


def _per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    running = np.concatenate([[0], np.cumsum(flags)])
    return running[bounds[1:]] - running[bounds[:-1]]


_IS_SYMBOL = np.zeros(256, bool)
_IS_SYMBOL[list(SYMBOLS.encode())] = True
_IN_WORD = np.ones(256, bool)
_IN_WORD[[9, 10, 11, 12, 13, 32]] = False
_IN_WORD[0x80:0xC0] = False  # later bytes of a character


def report(texts: pa.Array) -> pa.Array:
    """Judge a batch of texts; one struct of ``REPORT_TYPE`` for each."""
    columns: list[list] = [[] for _ in range(7)]
    for block in word_blocks(texts):
        bounds = block.bounds
        whole = block.data.tobytes()
        judged = [judge_lines(whole[a:b].decode()) for a, b in zip(bounds[:-1], bounds[1:])]
        text, n_dup, lost = zip(*judged)
        found = (
            text,
            np.diff(block.first),
            _per_text(_IN_WORD[block.data], bounds),
            _per_text(_IS_SYMBOL[block.data], bounds),
            n_dup,
            repeated_words(block),
            lost,
        )
        for column, values in zip(columns, found):
            column.extend(values)
    names = ["text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lost_words"]
    types = [pa.string()] + [pa.int64()] * 6
    return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def judge_documents(
    docs: DataFrame, text_col: str = "text", report_col: str = "quality", max_lost_words: float = MAX_LOST_WORDS
) -> DataFrame:
    """Add a struct column with the cleaned text, the counts behind it and the verdict.

    Fields: ``text`` (without failed lines), ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``n_lost_words``,
    ``base_failed`` (too short or mostly repetition) and ``kept``.  The column
    replaces an input column of the same name.  No rows move between tasks.
    """
    # Non-deterministic only to the optimizer, which then never runs it twice for a later filter.
    judge = F.arrow_udf(report, REPORT_TYPE).asNondeterministic()
    found = docs.withColumn(report_col, judge(F.col(text_col).cast("string")))

    def field(name: str) -> Column:
        return F.col(f"`{report_col}`.{name}")

    failed = (field("n_words") < MIN_WORDS) | (100 * field("n_repeat_words") > MAX_REPEATED_PERCENT * field("n_words"))
    kept = ~failed & (field("n_lost_words") <= max_lost_words * field("n_words"))
    return found.withColumn(
        report_col, F.col(f"`{report_col}`").withField("base_failed", failed).withField("kept", kept)
    )


def keep_good_documents(docs: DataFrame, max_lost_words: float = MAX_LOST_WORDS) -> DataFrame:
    """Documents that pass, with cleaned text and its length; columns stay as they were."""
    judged = judge_documents(docs, report_col="__quality", max_lost_words=max_lost_words).where("__quality.kept")
    return with_text(judged, F.col("__quality.text")).drop("__quality")


def with_text(docs: DataFrame, text: Column) -> DataFrame:
    """Replace ``text`` and, where there is one, its length ``n_chars``."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast("bigint")) if "n_chars" in docs.columns else docs


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return judge_documents(docs).select(
        "doc_id",
        *[f"quality.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "quality.base_failed",
        "quality.kept",
        "quality.n_lost_words",
    )
