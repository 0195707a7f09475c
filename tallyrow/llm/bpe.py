"""Byte-level BPE encoding and decoding by speculation and verification.

The vocabulary file of the ``tokenizers`` library is read as data; the
encoding itself works in three steps over the distinct words of a batch:

1. propose: cut each word greedily into the longest vocabulary entries;
2. verify: test every pair of adjacent tokens at once with numpy. A cut is the
   one that merging would have made if no merge could ever have crossed it;
3. merge: only words with a failing pair are merged exactly, in rank order.

Results per word are cached, in a cache of bounded size.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyrow.llm.tables import read
from tallyrow.llm.words import text_chunks

VOCABULARY_FILE = "byte_bpe_50k.json"

#: How byte-level vocabularies of this family split text into words.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

CACHED_WORDS = 120_000
#: Bytes of text encoded at once; their words take many times as much memory.
ENCODED_BYTES = 1 << 20
#: Code points below this are split by a faster pattern with the same classes.
COMMON = 0x250
BLANKS = "\t-\r \x85\xa0"
NEVER = np.int64(1) << 40


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are the characters from U+0100 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


class Codec:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters, vocab = _byte_letters(), spec["model"]["vocab"]
        plain = lambda token: bytes(letters[c] for c in token)
        self.ids = {plain(t): i for t, i in vocab.items() if all(c in letters for c in t) and i not in {a["id"] for a in spec["added_tokens"]}}
        self.size = max([*vocab.values(), *(a["id"] for a in spec["added_tokens"])]) + 1
        self.pieces = [b""] * self.size
        for piece, i in self.ids.items():
            self.pieces[i] = piece
        self.special = {}
        for added in spec["added_tokens"]:
            if added["lstrip"] or added["rstrip"] or added["single_word"]:
                raise ValueError(f"unsupported flags of added token {added['content']!r}")
            self.special[added["content"]] = added["id"]
            self.pieces[added["id"]] = added["content"].encode()
        self.split_special = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")")
        # born: the merge that makes a token (-1: a single byte); left, right: its two parts
        self.born = np.full(self.size, -1, np.int64)
        self.left = np.arange(self.size)
        self.right = np.arange(self.size)
        keys, made = [], []
        self.merges: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, merge in enumerate(spec["model"]["merges"]):
            a, b = merge if isinstance(merge, list) else merge.split(" ")
            a, b, c = vocab[a], vocab[b], vocab[a + b]
            self.merges[a, b] = rank, c
            self.born[c], self.left[c], self.right[c] = rank, a, b
            keys.append(a * self.size + b)
            made.append(c)
        order = np.argsort(keys)
        self.keys, self.ranks, self.made = np.array(keys)[order], order, np.array(made)[order]
        self.entries = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.entries.add_word(piece.decode("latin-1"), i)
        self.entries.make_automaton()
        self.sound = np.zeros(self.size, np.int8)  # 1: merging its own bytes gives the token; -1: it does not
        self.splitter = Tokenizer.from_file(path).pre_tokenizer
        self.common = frozenset(map(chr, range(COMMON)))
        letters, digits = ("".join(c for c in self.common if regex.match(kind, c)) for kind in (r"\p{L}", r"\p{N}"))
        classes = {r"[^\s\p{L}\p{N}]": f"[^{BLANKS}{letters}{digits}]", r"\p{L}": f"[{letters}]", r"\p{N}": f"[{digits}]", r"\s": f"[{BLANKS}]", r"\S": f"[^{BLANKS}]"}
        pattern = SPLIT.pattern
        for kind, members in classes.items():
            pattern = pattern.replace(kind, members)
        self.split_common = re.compile(pattern)
        self.known_letters = set(self.common)
        self.unsplit: dict[int, str] = {}
        self.cache: dict[str, tuple[int, ...]] = {}

    def words(self, text: str) -> list[str]:
        """Split a text as the library does, whose Unicode tables are older."""
        if self.common.issuperset(text):
            return self.split_common.findall(text)
        if not self.known_letters.issuperset(text):
            for c in set(text) - self.known_letters:
                if len(SPLIT.findall("!" + c)) != len(self.splitter.pre_tokenize_str("!" + c)):
                    self.unsplit[ord(c)] = "!"  # not yet a letter or digit there
                self.known_letters.add(c)
        if self.unsplit and any(chr(c) in text for c in self.unsplit):
            return [text[m.start() : m.end()] for m in SPLIT.finditer(text.translate(self.unsplit))]
        return SPLIT.findall(text)

    def propose(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The greedy cut of each word into the longest vocabulary entries.

        Returns the tokens of all words and the word that each belongs to. The
        words are scanned in one go, with a character between them that no
        entry holds. Every single byte is an entry, so the cuts have no gaps.
        """
        scanned = np.fromiter(chain.from_iterable(self.entries.iter_long("\u0100".join([w.decode("latin-1") for w in words]))), np.int64)
        ends, tokens = scanned[::2], scanned[1::2]
        stops = np.cumsum(np.fromiter((len(w) + 1 for w in words), np.int64, len(words)))
        return tokens, np.searchsorted(stops, ends, side="right")

    def rank_of(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of the merge of each pair (``NEVER`` where there is none) and its result."""
        key = a * self.size + b
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NEVER), self.made[at]

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging the joined bytes of each pair keeps the cut between them.

        Time runs backwards: of the two tokens at the cut, the one made last is
        taken apart, until both are bytes. A merge across the cut would have
        happened if its rank falls before either neighbour was itself merged;
        of equal merges the left one goes first.
        """
        fine = np.ones(len(a), bool)
        a, b, live = a.copy(), b.copy(), np.arange(len(a))
        end_a, end_b = np.full(len(a), NEVER), np.full(len(a), NEVER)
        while len(live):
            rank, _ = self.rank_of(a, b)
            crossed = (rank < end_a) & (rank <= end_b) & (rank < NEVER)
            fine[live[crossed]] = False
            born_a, born_b = self.born[a], self.born[b]
            take_a = born_a > born_b
            end_a, end_b = np.where(take_a, born_a, end_a), np.where(take_a, end_b, born_b)
            more = ~crossed & (np.maximum(born_a, born_b) >= 0)
            a, b = np.where(take_a, self.right[a], a)[more], np.where(take_a, b, self.left[b])[more]
            end_a, end_b, live = end_a[more], end_b[more], live[more]
        return fine

    def merge(self, word: bytes) -> list[int]:
        """Exact merging of one word: always the lowest rank, leftmost first."""
        tokens: list[int] = [self.ids[word[i : i + 1]] for i in range(len(word))]
        after = list(range(1, len(word) + 1))
        before = list(range(-1, len(word) - 1))
        heap = [(self.merges[p][0], i, p) for i, p in enumerate(zip(tokens, tokens[1:], strict=False)) if p in self.merges]
        heapq.heapify(heap)
        while heap:
            _, i, (a, b) = heapq.heappop(heap)
            j = after[i] if tokens[i] == a else len(word)
            if j >= len(word) or tokens[j] != b:
                continue
            tokens[i], tokens[j] = self.merges[a, b][1], -1
            after[i] = after[j]
            if after[i] < len(word):
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y < len(word) and (p := (tokens[x], tokens[y])) in self.merges:
                    heapq.heappush(heap, (self.merges[p][0], x, p))
        return [t for t in tokens if t >= 0]

    def merge_all(self, words: list[bytes]) -> list[list[int]]:
        """Exact merging of many short words at once, one merge a word and round."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        byte_ids = np.array([self.ids[bytes([b])] for b in range(256)])
        tokens, word = byte_ids[np.frombuffer(b"".join(words), np.uint8)], np.repeat(np.arange(len(words)), sizes)
        done_tokens, done_words = [], []
        while len(tokens):
            rank, made = self.rank_of(tokens[:-1], tokens[1:])
            rank = np.append(np.where(word[:-1] == word[1:], rank, NEVER), NEVER)
            heads = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            low = np.minimum.reduceat(rank, heads)
            counts = np.diff(np.append(heads, len(word)))
            active = np.repeat(low < NEVER, counts)
            done_tokens.append(tokens[~active])
            done_words.append(word[~active])
            hit = np.flatnonzero((rank == np.repeat(low, counts)) & active)
            hit = hit[np.append(True, word[hit][1:] != word[hit][:-1])] if len(hit) else hit
            tokens[hit] = made[hit] if len(hit) else tokens[hit]
            active[hit + 1] = False
            tokens, word = tokens[active], word[active]
        tokens, word = np.concatenate(done_tokens), np.concatenate(done_words)
        order = np.argsort(word, kind="stable")
        cuts, tokens = np.cumsum(np.bincount(word, minlength=len(words))).tolist(), tokens[order].tolist()
        return [tokens[a:b] for a, b in zip([0, *cuts], cuts, strict=False)]

    def learn(self, words: list[str]) -> None:
        """Encode words that are not cached yet."""
        plain = [w.encode() for w in words]
        tokens, owner = self.propose(plain)
        for t in np.unique(tokens[self.sound[tokens] == 0]).tolist():
            self.sound[t] = 1 if self.merge(self.pieces[t]) == [t] else -1
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, back = np.unique(tokens[inner] * self.size + tokens[inner + 1], return_inverse=True)
        fine = self.compatible(pairs // self.size, pairs % self.size)[back]
        wrong = np.union1d(owner[inner[~fine]], owner[self.sound[tokens] < 0])
        cuts = np.cumsum(np.bincount(owner, minlength=len(words))).tolist()
        tokens = tokens.tolist()
        found = [tuple(tokens[a:b]) for a, b in zip([0, *cuts], cuts, strict=False)]
        short = [i for i in wrong.tolist() if len(plain[i]) <= 64]
        for i, exact in zip(short, self.merge_all([plain[i] for i in short]) if short else [], strict=True):
            found[i] = tuple(exact)
        for i in wrong.tolist():
            if len(plain[i]) > 64:
                found[i] = tuple(self.merge(plain[i]))
        self.cache.update(zip(words, found, strict=True))

    def encode_batch(self, texts: list[str | None]) -> list[list[int]]:
        """Token ids of each text; null and empty texts have none."""
        words = self.known_words(texts)
        token_ids = self.cache.__getitem__
        return [list(chain.from_iterable(map(token_ids, w))) for w in words]

    def count_batch(self, texts: list[str | None]) -> list[int]:
        """Number of tokens of each text."""
        words = self.known_words(texts)
        token_ids = self.cache.__getitem__
        return [sum(map(len, map(token_ids, w))) for w in words]

    def known_words(self, texts: list[str | None]) -> list[list[str]]:
        """The words of each text, after making sure that all are in the cache."""
        words = [self.whole_words(t) if t else [] for t in texts]
        distinct = set(chain.from_iterable(words))
        if len(self.cache) > CACHED_WORDS:  # start anew from this batch's words
            self.cache = {w: self.cache[w] for w in distinct if w in self.cache}
        self.cache |= {s: (i,) for s, i in self.special.items()}
        new = [w for w in distinct if w not in self.cache]
        if new:
            self.learn(new)
        return words

    def whole_words(self, text: str) -> list[str]:
        """The words of a text, with special tokens standing as one word each."""
        if not any(s in text for s in self.special):
            return self.words(text)
        return [w for part in self.split_special.split(text) for w in ([part] if part in self.special else self.words(part))]

    def decode(self, ids: list[int]) -> str:
        pieces = self.pieces
        return b"".join([pieces[i] for i in ids]).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(path: str) -> Codec:
    """One codec per Python worker and file."""
    return Codec(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)


def encode(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every whole text.

    Null and empty texts get an empty array. Rows are kept as they are, also
    repeated ones; other columns are left out. The file must be readable under
    the same path on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(path)
        for chunk in text_chunks(batches, limit=ENCODED_BYTES):
            ids = c.encode_batch(chunk.column("text").to_pylist())
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            flat = np.fromiter((i for x in ids for i in x), np.int32, int(sizes.sum()))
            lists = pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), pa.array(flat))
            yield pa.RecordBatch.from_arrays([chunk.column("doc_id"), lists], ["doc_id", "ids"])
        c.cache.clear()  # the worker stays around, maybe for other work

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, ids array<int>")


def decode(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with the ``text`` that its ``ids`` stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(path)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [c.decode(ids or []) for ids in (x.as_py() for x in part.column("ids"))] if part.num_rows < 2 else _decode_rows(c, part.column("ids"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("ids"), pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(run, f"doc_id {kind}, ids array<int>, text string")


def _decode_rows(c: Codec, lists: pa.ListArray) -> list[str]:
    at = lists.offsets.to_numpy()
    flat = lists.values.to_numpy(zero_copy_only=False)
    return [c.decode(flat[a:b].tolist()) for a, b in zip(at[:-1], at[1:], strict=True)]


def round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document; digests of the ids and of the text."""
    path = vocabulary_path()
    back = decode(encode(read(spark, root, "documents"), path), path)
    return back.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
