"""Spelling variants: words one letter apart, found in tries of letter counts.

1. Two words are near if one inserted, deleted or replaced letter turns one into the
   other.  Such words share their first or their last half, so each word goes to the groups
   of its halves, and near words meet in one of them.
2. Within a group, words stand in a trie by how often they use the letters of each letter
   group in turn.  A search from a word goes down depth first and may meet one letter more
   in one letter group and one fewer in another.  Words at the leaves it reaches are compared.
3. Each word takes the near word of largest count as its form, if that one is used much
   more often; following forms leads to the root of a word.

Groups are small, as their words are distinct.  One that is not is dealt over several
tasks: each keeps a part of the words, and all words of the group search every part.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corpfacts.llm.jobs import map_batches, small_batches, stored

# Latin letters of U+00C0 to U+00FF take two bytes in UTF-8.
RUNS = re.compile(rb"(?:[A-Za-z]++|\xc3[\x80-\xbf])++")
LONG_TEXT = 1 << 22
COUNTED_WORDS = 300_000

# Letters by letter group, of about the same use each; all others follow their code.
LETTER_GROUPS = ["ez", "aqj", "ixk", "nwv", "sgb", "tyfp", "rchm", "oldu"]
GROUP_OF_BYTE = bytes(next((at for at, letters in enumerate(LETTER_GROUPS) if chr(code) in letters),
                           code % len(LETTER_GROUPS)) for code in range(256))
GROUP_WORDS = 50_000
ROWS_AT_ONCE = 10_000

NEAR = "word string, n_near long, near_n long, near string"


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(word, n) of a task's texts; a word may come more than once."""
    def output() -> pa.RecordBatch:
        words = [word.decode() for word in total]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()),
                                           pa.array(list(total.values()), pa.int64())], ["word", "n"])

    total: Counter = Counter()
    for batch in small_batches(batches):
        for text in batch.column(0).to_pylist():
            text = text.lower()
            total.update(RUNS.findall(text) if len(text) < LONG_TEXT
                         else (found[0] for found in RUNS.finditer(text)))
            if len(total) > COUNTED_WORDS:
                yield output()
                total.clear()
    yield output()


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(word, n): how often the texts use each run of Latin letters, with A-Z in lower case.

    Null and empty texts have no words.  Repeated rows count again.
    """
    texts = docs.select(F.col(text_col).cast("binary").alias("text")).dropna()
    return map_batches(texts, _counts, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def letter_counts(word: str) -> list[int]:
    """How many letters of a word belong to each letter group."""
    groups = word.encode("latin-1", "replace").translate(GROUP_OF_BYTE)
    return [groups.count(at) for at in range(len(LETTER_GROUPS))]


def one_edit_apart(word: str, other: str) -> bool:
    """Whether one letter is replaced in ``other``, or one inserted; it is never shorter."""
    at = next((at for at, (a, b) in enumerate(zip(word, other)) if a != b), len(word))
    if len(word) == len(other):
        return at < len(word) and word[at + 1:] == other[at + 1:]
    return word[at:] == other[at + 1:]


def _within_one(trie: dict, counts: list[int]) -> Iterator[list]:
    """Leaves whose letter counts differ by one more at most and one fewer at most."""
    waiting = [(trie, 0, 1, 1)]
    while waiting:
        node, level, more, fewer = waiting.pop()
        if level == len(counts):
            yield node
            continue
        count = counts[level]
        for change in range(-fewer, more + 1):
            child = node.get(count + change)
            if child is not None:
                waiting.append((child, level + 1, more - (change > 0), fewer - (change < 0)))


def near_pairs(members: Iterable[tuple[str, int, bool, bool, bool]]) -> Iterator[tuple[str, int, str, int]]:
    """Pairs of near words with their counts, from one group of words that share a half.

    Members are (word, n, longer, kept, last): ``longer`` words have a letter more than the
    others and do not search; only ``kept`` ones are found; ``last`` tells which half is shared.
    """
    trie, searching = {}, []
    for word, n, longer, kept, last in members:
        counts = letter_counts(word)
        if not longer:
            searching.append((word, n, counts, last))
        if kept:
            node = trie
            for count in counts[:-1]:
                node = node.setdefault(count, {})
            node.setdefault(counts[-1], []).append((word, n))
    for word, n, counts, last in searching:
        half = len(word) // 2
        for leaf in _within_one(trie, counts):
            for other, other_n in leaf:
                longer = len(other) > len(word)
                # Words of one length meet as a pair once; a longer word may share both halves.
                if ((longer or word < other) and one_edit_apart(word, other)
                        and not (longer and last and word[:half] == other[:half])):
                    yield word, n, other, other_n


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word with near words in a group: their number, and the best one with its count."""
    def output() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(values, kind) for values, kind in
             zip(zip(*found), (pa.string(), pa.int64(), pa.int64(), pa.string()))],
            ["word", "n_near", "near_n", "near"])

    rows = (row for batch in small_batches(batches)
            for row in zip(*(column.to_pylist() for column in batch.columns)))
    found = []
    for _, group in groupby(rows, key=lambda row: row[:2]):
        near: dict[str, list] = {}
        for word, n, other, other_n in near_pairs(row[2:] for row in group):
            for one, best in ((word, (-other_n, other)), (other, (-n, word))):
                entry = near.setdefault(one, [0, best])
                entry[0] += 1
                entry[1] = min(entry[1], best)
        found += [(word, count, -best[0], best[1]) for word, (count, best) in near.items()]
        if len(found) >= ROWS_AT_ONCE:
            yield output()
            found = []
    if found:
        yield output()


def _halves(words: DataFrame) -> DataFrame:
    """(group, word, n, longer, last): each word in the groups where near words can meet it."""
    def part(shorter: int, last: int) -> Column:
        """The group of words with ``shorter`` letters fewer, for the first or last half."""
        size = F.length("word") - shorter
        half = F.floor(size / 2).cast("int")
        text = F.substring("word", half + 1 + shorter, size) if last else F.substring("word", F.lit(1), half)
        return F.struct(F.xxhash64(size, F.lit(last), text).alias("group"),
                        F.lit(bool(shorter)).alias("longer"), F.lit(bool(last)).alias("last"))

    parts = F.array(*[part(shorter, last) for shorter in (0, 1) for last in (0, 1)])
    return words.select("word", "n", F.inline(parts)).select("group", "word", "n", "longer", "last")


def near_words(words: DataFrame, group_words: int = GROUP_WORDS) -> DataFrame:
    """(word, n_near, near, near_n) for words with near ones among ``words`` (word, n).

    ``near`` is the near word of largest count; of equal ones, the first in code-point order.
    """
    halves = _halves(words)
    large = (halves.groupBy("group").agg(F.count("*").alias("size")).where(F.col("size") > group_words)
             .select("group", F.ceil(F.col("size") / group_words).cast("int").alias("parts")))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    dealt = (halves.join(large, "group", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("own", own)
             .withColumn("part", F.explode(F.when(F.col("longer"), F.array("own"))
                                           .otherwise(F.sequence(F.lit(0), F.col("parts") - 1))))
             .select("group", "part", "word", "n", "longer", (F.col("part") == F.col("own")).alias("kept"), "last")
             .repartition("group", "part").sortWithinPartitions("group", "part"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near"))
    return (map_batches(dealt, _near, NEAR).groupBy("word")
            .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.order")).alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) from (word, form): each step doubles how far a word looks ahead."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = stored(roots.join(ahead, "root", "left").select("word", "root", "next"), "roots")
        if further.where("next is not null").isEmpty():
            return roots
        roots = further.select("word", F.coalesce("next", "root").alias("root"))


def spelling_variants(words: DataFrame, shortest: int = 5, fewest: int = 3, lead: float = 2.0) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of ``words`` (word, n), which are distinct.

    Words under ``shortest`` letters or ``fewest`` uses are left out.  A word's ``form`` is its
    near word of largest count if used ``lead`` times as often or more, else null; ``root`` is
    where the forms end, the word itself without one.  ``lead`` has to be above 1.
    """
    used = stored(words.where((F.length("word") >= shortest) & (F.col("n") >= fewest)).select("word", "n"),
                  "words")
    has_form = F.col("near_n") >= F.lit(lead) * F.col("n")
    formed = stored(used.join(near_words(used), "word", "left")
                    .select("word", F.when(has_form, F.col("near")).alias("form"), "n",
                            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
                            F.when(has_form, F.col("near_n")).alias("form_n")), "word-forms")
    return (formed.join(_roots(formed.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
