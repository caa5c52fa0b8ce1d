"""Byte-pair encoding of a corpus by depth-first traversal of a trie of its words.

Merging symbols pair by pair repeats the work for every word. Here the last token of a prefix's
encoding is its only state: the encoding of a prefix is that of a shorter prefix plus one token, and
a token may follow another if no merge would have joined them across their border. Walking the trie
of all new words depth-first, each shared prefix is worked out once.
"""

from __future__ import annotations

import json
import math
import re
from array import array
from collections.abc import Iterable
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nutrispark.llm.tables import map_batches, read, slices_of_texts
from nutrispark.llm.token_files import vocabulary_text

VOCABULARY = "word_bpe_49k.json"
# Words after which a worker begins a new memory; it keeps the one before until then. Each takes about 200 bytes.
MEMO_WORDS = 350_000

_encoders: dict[str, WordEncoder] = {}


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = (b for b in range(256) if b not in plain)
    letters = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(other)}
    return [letters[b] for b in range(256)]


def token_names(spec: dict) -> dict[int, str]:
    """The token that each id stands for, special ones too."""
    return {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}


def decode(ids: bytes, names: dict[int, str]) -> str:
    """The tokens, separated by spaces, as for any vocabulary without a decoder."""
    return " ".join(map(names.__getitem__, np.frombuffer(ids, np.uint32).tolist()))


class WordEncoder:
    """Encoder and decoder for a vocabulary of merges with a word-end suffix (tokenizer JSON)."""

    def __init__(self, specification: str):
        from tokenizers import Tokenizer

        spec = json.loads(specification)
        model = spec["model"]
        self._ids: dict[str, int] = model["vocab"]
        self._end: str = model["end_of_word_suffix"]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._rank = {pair: i for i, pair in enumerate(pairs)}
        self._halves = {a + b: (a, b) for a, b in reversed(pairs)}
        self._longest = max(map(len, self._ids))
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_pattern = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")") if self._special else None
        tokenizer = Tokenizer.from_str(specification)
        self._normalizer, self._splitter = tokenizer.normalizer, tokenizer.pre_tokenizer
        self._words = regex.compile(next(
            p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split").replace(r"\s", r"\p{White_Space}"))
        self._letters = byte_letters()
        self._names = token_names(spec)
        self._follows: dict[tuple[str, str], bool] = {}
        self._spines: dict[tuple[str, int], list[tuple[str, float]]] = {}
        self._usable = {t: i for t, i in self._ids.items() if self._is_own_encoding(t)}
        self._memo: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}

    @staticmethod
    def shared(specification: str) -> WordEncoder:
        """The encoder of this Python worker, which keeps its words from task to task."""
        key = xxhash.xxh64_hexdigest(specification)
        if key not in _encoders:
            _encoders[key] = WordEncoder(specification)
        return _encoders[key]

    def _spine(self, token: str, side: int) -> list[tuple[str, float]]:
        """The symbols that stood at one end of a token while it was merged, each with the rank that ended it."""
        key = (token, side)
        if key not in self._spines:
            found, until = [(token, math.inf)], math.inf
            while token in self._halves:
                until = self._rank[self._halves[token]]
                token = self._halves[token][side]
                found.append((token, until))
            self._spines[key] = found
        return self._spines[key]

    def _may_follow(self, left: str, right: str) -> bool:
        """Whether no merge joins the two tokens' symbols before both tokens are complete.

        Merges run by rank, and from left to right within a rank.
        """
        return not any(self._rank[a, b] < end_a and self._rank[a, b] <= end_b
                       for a, end_a in self._spine(left, 1) for b, end_b in self._spine(right, 0) if (a, b) in self._rank)

    def _is_own_encoding(self, token: str) -> bool:
        """Whether merging a token's symbols gives the token itself."""
        if token not in self._halves:
            return True
        left, right = self._halves[token]
        last = self._rank[left, right]
        return not any(self._rank.get((a, b), last) < min(end_a, last) and self._rank[a, b] <= end_b
                       for a, end_a in self._spine(left, 1) for b, end_b in self._spine(right, 0))

    def _last_token(self, word: str, end: int, lasts: list[str], suffix: str = "") -> str:
        """The last token of the encoding of word[:end] + suffix, from the last tokens of the shorter prefixes."""
        usable, follows = self._usable, self._follows
        for start in range(max(0, end - self._longest), end):
            token = word[start:end] + suffix
            if token in usable:
                if not start:
                    return token
                pair = lasts[start], token
                if pair not in follows:
                    follows[pair] = self._may_follow(*pair)
                if follows[pair]:
                    return token
        raise ValueError(f"the vocabulary lacks a symbol of {word[:end] + suffix!r}")

    def encode_words(self, words: Iterable[str]) -> dict[str, bytes]:
        """Token ids of different words, given in byte letters.

        Sorted words are the depth-first order of their trie: ``path`` is the current branch, and what a
        word shares with the one before is still on it.
        """
        found, path, before, ids_of = {}, [""], "", self._ids
        for word in sorted(words):
            shared = len(commonprefix((word, before)))
            del path[shared + 1:]
            for end in range(len(path), len(word)):
                path.append(self._last_token(word, end, path))
            token = self._last_token(word, len(word), path, self._end)
            ids, end = [ids_of[token]], len(word) + len(self._end) - len(token)
            while end:
                token = path[end]
                ids.append(ids_of[token])
                end -= len(token)
            found[word], before = array("I", reversed(ids)).tobytes(), word
        return found

    def _split(self, chunk: str) -> list[str]:
        """The words of a chunk in byte letters. Which rarer characters are letters is left to the library."""
        if max(chunk, default="") > "\u04ff":
            return [word for word, _ in self._splitter.pre_tokenize_str(chunk)]
        return [self._in_letters(w) for w in ([chunk] if chunk.isalpha() else self._words.findall(chunk))]

    def _in_letters(self, word: str) -> str:
        return word if word.isascii() and word.isprintable() else "".join([self._letters[b] for b in word.encode("utf-8")])

    def _learn(self, chunks: list[str]) -> None:
        """Remember the ids of new chunks: runs of anything but white space, which hold one or more words."""
        special = {c: [p for p in self._special_pattern.split(c) if p] for c in chunks if "<|" in c} if self._special_pattern else {}
        plain = [c for c in chunks if c not in special] + [p for ps in special.values() for p in ps if p not in self._special]
        normal = self._normalizer.normalize_str(" ".join(plain)).split(" ") if plain else []
        split = [self._split(n) for n in normal]
        ids = self.encode_words(set().union(*split))
        known = dict(zip(plain, [b"".join([ids[w] for w in words]) for words in split]))
        known |= {name: array("I", [i]).tobytes() for name, i in self._special.items()}
        self._memo.update(known)
        self._memo.update({c: b"".join([known[p] for p in ps]) for c, ps in special.items()})

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The token ids of each text as little-endian uint32; none for null."""
        chunks = [_chunks(t or "") for t in texts]
        if len(self._memo) > MEMO_WORDS:
            self._older, self._memo = self._memo, {}
        new = set().union(*chunks).difference(self._memo)
        again = {c: self._older[c] for c in new if c in self._older}
        self._memo.update(again)
        self._learn(list(new.difference(again)))
        return [b"".join(map(self._memo.__getitem__, c)) for c in chunks]

    def decode(self, ids: bytes) -> str:
        return decode(ids, self._names)


_INFORMATION_SEPARATORS = re.compile("[\x1c-\x1f]")
_WORD_BEFORE_MARK = re.compile(r"(?<=[0-9A-Za-z\u00e0-\u00f6])([.,])(?=\s)")


def _chunks(text: str) -> list[str]:
    """The text between white space, with a single full stop or comma after a word as a chunk of its own.

    Python also splits at the separators 0x1C to 0x1F, which are no white space here.
    """
    if _INFORMATION_SEPARATORS.search(text):
        return [c for c in regex.split(r"[^\S\x1c-\x1f]+", text) if c]
    return _WORD_BEFORE_MARK.sub(r" \1", text).split()


def encode_documents(docs: DataFrame, specification: str, decoded: bool = False) -> DataFrame:
    """``doc_id, tokens``: the token ids of every text as little-endian uint32, none for null and empty texts.

    With ``decoded``, also ``text``: what the ids stand for, decoded by the same worker.
    """
    shared = docs.sparkSession.sparkContext.broadcast(specification)

    def run(batch: pa.RecordBatch):
        encoder = WordEncoder.shared(shared.value)
        for some in slices_of_texts(batch):
            tokens = encoder.encode(some.column("text").to_pylist())
            yield {"doc_id": some.column("doc_id"), "tokens": tokens} | ({"text": list(map(encoder.decode, tokens))} if decoded else {})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return map_batches(texts, run, "doc_id bigint, tokens binary" + ", text string" * decoded)


def decode_documents(encoded: DataFrame, specification: str) -> DataFrame:
    """``doc_id, tokens, text``: the text that the token ids of ``encode_documents`` stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(token_names(json.loads(specification)))

    def run(batch: pa.RecordBatch):
        for first in range(0, len(batch), 1000):
            some = batch.slice(first, 1000)
            yield {"doc_id": some.column("doc_id"), "tokens": some.column("tokens"),
                   "text": [decode(t, shared.value) for t in some.column("tokens").to_pylist()]}

    return map_batches(encoded.select("doc_id", "tokens"), run, "doc_id bigint, tokens binary, text string")


def word_bpe(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's token ids, and digest of the text decoded from them."""
    return encode_documents(read(spark, root, "documents"), vocabulary_text(VOCABULARY), decoded=True).select(
        "doc_id", (F.length("tokens") / 4).cast("long").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))
