"""Spelling variants of words, found with a bidirectional FM-index of the vocabulary.

Two words are near if one insertion, deletion or replacement turns one into
the other. Such a pair agrees in the first or in the second half of the shorter
word. So a search first matches one half exactly, bounded by a delimiter, and
then extends across the other half with one error allowed. Matches are
intervals of suffix ranks. Two indexes, of the words and of the reversed words,
keep their intervals in step, so that a match can grow on either side.

The vocabulary is dealt into shards by the words' halves: a word is indexed
where its first half belongs and where its second half belongs, and searches
where the words that may be near it are. No shard needs the others, and a word
only ever meets words that share half of its letters.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstat.llm.tables import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
# Words that one shard indexes, on average.
SHARD = 50_000
# Searches that run at once in a task.
CHUNK = 4_096
BLOCK = 32


class SuffixRanks:
    """FM-index of sorted words, each between delimiters (symbol 0).

    ``flat`` holds the words' symbols (from 1) one after the other, ``sizes`` their lengths.
    """

    def __init__(self, flat: np.ndarray, sizes: np.ndarray, symbols: int):
        n = len(sizes)
        text = np.zeros(len(flat) + n + 1, np.int64)
        text[np.arange(len(flat)) + np.repeat(np.arange(n), sizes) + 1] = flat
        # A delimiter ranks as the word after it does, so every suffix is told apart at the next one.
        rank = text + n
        rank[text == 0] = np.append(np.arange(1, n + 1), 0)
        reach = 1
        while True:
            after = np.zeros_like(rank)
            after[:-reach] = rank[reach:]
            key = rank * (len(text) + symbols) + after
            order = np.argsort(key, kind="stable")
            rank[order] = np.append(0, np.cumsum(np.diff(key[order]) > 0))
            if rank[order[-1]] == len(text) - 1:
                break
            reach *= 2
        before = text[order - 1].astype(np.uint16)
        self.size = len(text)
        self.before = np.append(before, np.full(-len(before) % BLOCK + BLOCK, symbols, np.uint16)).reshape(-1, BLOCK)
        counts = np.bincount(
            np.repeat(np.arange(len(self.before)), BLOCK) * (symbols + 1) + self.before.ravel(),
            minlength=len(self.before) * (symbols + 1),
        ).reshape(len(self.before), -1)
        # Symbols below each one, before each block.
        self.below = np.zeros((len(self.before) + 1, symbols + 2), np.int32)
        self.below[1:, 1:] = counts.cumsum(axis=0).cumsum(axis=1)
        self.start = np.append(0, np.cumsum(np.bincount(before, minlength=symbols)))

    def count(self, row: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many of the symbols preceding the suffixes before ``row`` are below ``symbol``, and how many equal it."""
        block, inside = np.divmod(row, BLOCK)
        near = np.where(np.arange(BLOCK) < inside[:, None], self.before[block], np.uint16(65535))
        symbol16 = symbol.astype(np.uint16)[:, None]
        below, equal = np.count_nonzero(near < symbol16, axis=1), np.count_nonzero(near == symbol16, axis=1)
        at = self.below[block, symbol]
        return at + below, self.below[block, symbol + 1] - at + equal


def grow(ranks: SuffixRanks, match: np.ndarray, symbol: np.ndarray) -> np.ndarray:
    """Extend matches by one symbol on the side that ``ranks`` reads from.

    A match has three rows: its first suffix rank in ``ranks``, its first rank in
    the index of the other direction, and the number of its occurrences.
    """
    own, other, size = match
    below, equal = ranks.count(own, symbol)
    below_end, equal_end = ranks.count(own + size, symbol)
    return np.stack([ranks.start[symbol] + equal, other + below_end - below, equal_end - equal])


class Vocabulary:
    """Bidirectional index of distinct words, and searches over it with one error."""

    def __init__(self, words: list[str], alphabet: np.ndarray):
        self.alphabet = alphabet
        self.orders, self.ranks = [], []
        for texts in (words, [w[::-1] for w in words]):
            order = sorted(range(len(words)), key=texts.__getitem__)
            flat, sizes = self.encode([texts[i] for i in order])
            self.orders.append(np.array(order))
            self.ranks.append(SuffixRanks(flat, sizes, len(alphabet) + 1))

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        return np.searchsorted(self.alphabet, points) + 1, np.array([len(w) for w in words], np.int64)

    def near(self, words: list[str], halves: np.ndarray, from_end: bool) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``words``, position in the index) with one error outside the first ``halves`` symbols.

        With ``from_end``, words are read from their end. Of two words of equal
        length only the greater finds the other, and of two others the longer.
        """
        left, right = self.ranks[::-1] if from_end else self.ranks
        flat, sizes = self.encode([w[::-1] for w in words] if from_end else words)
        first = np.cumsum(sizes) - sizes
        word = np.arange(len(words))
        match = np.stack([np.zeros_like(word), np.zeros_like(word), np.full_like(word, left.size)])
        for step in range(int(halves.max(initial=0)) + 1):
            growing = step <= halves[word]
            at = halves[word] - 1 - step
            symbol = np.where(at >= 0, flat[first[word] + np.maximum(at, 0)], 0)
            match[:, growing] = grow(left, match[:, growing], symbol[growing])
            word, match = word[match[2] > 0], match[:, match[2] > 0]

        # From here on matches grow towards the other end, so the two ranks change places.
        match, at, wrong = match[[1, 0, 2]], halves[word], np.zeros(len(word), bool)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
        while len(word):
            ended = at == sizes[word]
            whole = grow(right, match[:, ended & wrong], np.zeros(np.count_nonzero(ended & wrong), np.int64))
            hit = whole[2] > 0
            found.append((word[ended & wrong][hit], whole[1][hit] - 1))
            word, match, at, wrong = word[~ended], match[:, ~ended], at[~ended], wrong[~ended]
            symbol = flat[first[word] + at]

            exact = np.flatnonzero(~wrong)
            state, other = self._symbols_below(right, match[:, exact], symbol[exact])
            replaced = exact[state]
            source = np.concatenate([np.arange(len(word)), replaced])
            grown = grow(right, match[:, source], np.concatenate([symbol, other]))
            alive = grown[2] > 0
            error = np.concatenate([wrong, np.ones(len(replaced), bool)])
            # Leaving out the word's own symbol keeps the match as it is.
            word, match, at, wrong = (
                np.concatenate([word[source][alive], word[exact]]),
                np.concatenate([grown[:, alive], match[:, exact]], axis=1),
                np.concatenate([at[source][alive], at[exact]]) + 1,
                np.concatenate([error[alive], np.ones(len(exact), bool)]),
            )
        pairs = np.unique(np.stack([np.concatenate([f[i] for f in found]) for i in (0, 1)]), axis=1)
        return pairs[0], self.orders[1 if from_end else 0][pairs[1]]

    def _symbols_below(self, ranks: SuffixRanks, match: np.ndarray, symbol: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each match, the letters below ``symbol`` that may come next: (position of the match, letter)."""
        few = match[2] < len(self.alphabet)
        state = np.repeat(np.flatnonzero(few), match[2, few])
        inside = np.arange(len(state)) - np.repeat(np.cumsum(match[2, few]) - match[2, few], match[2, few])
        letter = ranks.before.ravel()[match[0, state] + inside].astype(np.int64)
        many = np.flatnonzero(~few)
        state = np.concatenate([state, np.repeat(many, len(self.alphabet))])
        letter = np.concatenate([letter, np.tile(np.arange(1, len(self.alphabet) + 1), len(many))])
        usable = (letter > 0) & (letter < symbol[state])
        pairs = np.unique(state[usable] * (len(self.alphabet) + 1) + letter[usable])
        return np.divmod(pairs, len(self.alphabet) + 1)


def _search_shard(rows: pa.Table) -> pa.Table:
    """All near pairs that the searches of one shard find among its indexed words."""
    word, n = rows.column("word").to_pylist(), rows.column("n").to_numpy()
    half, from_end = rows.column("half").to_numpy(), rows.column("from_end").to_numpy(zero_copy_only=False)
    entries: dict[str, int] = {w: i for i, (w, keep) in enumerate(zip(word, rows.column("indexed").to_pylist(), strict=True)) if keep}
    alphabet = np.unique(np.frombuffer("".join(set(word)).encode("utf-32-le"), np.uint32))
    pairs = [(np.zeros(0, np.int64), np.zeros(0, np.int64))]
    if entries:
        index, place = Vocabulary(list(entries), alphabet), np.array(list(entries.values()))
        for side in (False, True):
            asked = np.flatnonzero(from_end == side)
            for start in range(0, len(asked), CHUNK):
                chunk = asked[start : start + CHUNK]
                own, other = index.near([word[i] for i in chunk], half[chunk].astype(np.int64), side)
                pairs.append((chunk[own], place[other]))
    a, b = (np.concatenate([p[i] for p in pairs]) for i in (0, 1))
    words = rows.column("word").combine_chunks()
    return pa.table({"word": words.take(pa.array(a)), "n": n[a], "near": words.take(pa.array(b)), "near_n": n[b]})


def near_words(vocabulary: DataFrame, least: int) -> DataFrame:
    """Pairs of near words, both ways round: word, n, near, near_n.

    ``vocabulary`` holds distinct words of at least ``least`` letters and their
    counts ``n``, and should be stored, as it is read twice.
    """
    size = F.char_length("word")
    half, shorter_half = F.floor(size / 2), F.floor((size - 1) / 2)

    def place(from_end: bool, length: Column, indexed: bool) -> Column:
        part = F.right(F.col("word"), length) if from_end else F.left(F.col("word"), length)
        return F.struct(F.lit(from_end).alias("from_end"), length.cast("int").alias("half"), part.alias("part"), F.lit(indexed).alias("indexed"))

    # A word looks for others of its own length, and for those with one letter less.
    places = F.array(
        place(False, half, True), place(True, size - half, True),
        F.when((size > least) & (half != shorter_half), place(False, shorter_half, False)),
        F.when(size > least, place(True, size - 1 - shorter_half, False)),
    )
    shards = -(-2 * vocabulary.count() // SHARD) or 1
    dealt = vocabulary.select("word", "n", F.explode(F.filter(places, lambda p: p.isNotNull())).alias("p"))
    found = (
        dealt.select("word", "n", "p.from_end", "p.half", "p.indexed", F.pmod(F.xxhash64("p.from_end", "p.part"), F.lit(shards)).alias("shard"))
        .groupBy("shard").applyInArrow(lambda rows: _search_shard(rows), "word string, n long, near string, near_n long").distinct()
    )
    return found.unionByName(found.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow forms to the last: word, root. Every step at least halves what is left of a chain."""
    links = stored(forms, "spelling_roots")
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = stored(links.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "spelling_roots")
        links = further.select("word", "root")
        if further.where("moved").isEmpty():
            return links


def document_words(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters in whole texts, with only A-Z lower-cased: doc_id, word."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(F.col("text").cast("string"), F.lit(LETTERS), F.lit(0))).alias("word"))
    return runs.withColumn("word", F.translate("word", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def spelling_forms(words: DataFrame, least_letters: int = 6, least_rows: int = 5, times: int = 5) -> DataFrame:
    """The usual spelling of each word, if a near word is at least ``times`` as frequent.

    ``words`` has a row for each occurrence in column ``word``; nulls are left
    out, and so are words with under ``least_letters`` letters or
    ``least_rows`` occurrences. ``form`` is the most frequent near word (ties:
    the smallest), if frequent enough. ``root`` is where the forms of forms end.
    Returns word, form, root, n, n_near, form_n.
    """
    counts = words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    vocabulary = stored(counts.where(F.col("n") >= least_rows), "vocabulary")
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), F.col("near")))
    near = near_words(vocabulary, least_letters).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.minus") >= times * F.col("n")
    near = stored(
        near.select("word", "n_near", F.when(usual, F.col("best.near")).alias("form"), F.when(usual, -F.col("best.minus")).alias("form_n")),
        "near_words",
    )
    roots = _roots(near.where("form is not null").select("word", F.col("form").alias("root")))
    return vocabulary.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"
    )
