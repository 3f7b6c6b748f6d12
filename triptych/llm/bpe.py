"""Byte-pair encoding as a stream: tokens leave as soon as no later text can change them.

Merges act locally. A merge can only be prevented by an earlier-ranked merge that
takes its right part, which in turn can only be prevented by a still earlier one,
and so on, so the merge list itself bounds how far ahead a token's fate is
decided. Beyond that lookahead tokens are final, and a word of any length is
encoded with a buffer of constant size, in time linear in its length.

The vocabulary file is read where the session runs and travels to the tasks as a
broadcast of fixed size, so executors need no copy of it.
"""

from __future__ import annotations

import codecs
import json
import os
import re
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from triptych.llm import words as W

WORD_FILE = "word_bpe_49k.json"
# Words whose ids a task remembers between slices of text.
REMEMBERED = 300_000
# Words of up to this many bytes are merged many at a time.
TOGETHER = 48
WORD_END = "</w>"

_NONE = 1 << 62

# White space, letters and numbers among the first 256 characters, which most text keeps to.
_LATIN = {r"\s": r"\t-\r \x85\xa0", r"\p{L}": "A-Za-zªµºÀ-ÖØ-öø-ÿ", r"\p{N}": "0-9²³¹¼-¾"}
# Text may be cut before these characters without changing how it composes.
_SAFE = regex.compile("[\x00-˿ぁ-ゖ一-鿿가-힣]")
# Letters and numbers (code points, hexadecimal) that Unicode got after version 16. The
# vocabulary's own tools do not know them, so they count as other signs.
NEWER_LETTERS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF
10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686
16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191
191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE
1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479
3D000-3FC3F
"""
_NEWER = "".join("-".join(chr(int(end, 16)) for end in span.split("-")) for span in NEWER_LETTERS.split())
_HAS_NEWER = re.compile(f"[{_NEWER}]")
# Small letters of capitals newer than Unicode 15.1, which Python may not know yet.
NEWER_CAPITALS = {
    0x1C89: 0x1C8A, 0xA7CB: 0x0264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB,
    0xA7DC: 0x019B, **{c: c + 0x20 for c in range(0x10D50, 0x10D66)}, **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)},
}
_HAS_NEWER_CAPITALS = re.compile(f"[{''.join(map(chr, NEWER_CAPITALS))}]")
# Runs that further text can make longer.
_GROWING = (
    regex.compile(rf"(?V1)[\p{{L}}--[{_NEWER}]]+"),
    regex.compile(rf"(?:[^\s\p{{L}}\p{{N}}]|[{_NEWER}])+"),
)
# Characters of a text that are encoded in one step, and characters whose words are merged together.
STEP = 1 << 16
GATHERED = 1 << 21


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in shown]
    return [chr(b) if b in shown else chr(256 + hidden.index(b)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[int, int, int]], parts: dict[int, tuple[int, int]], length: dict[int, int]) -> int:
    """How many symbols past its end can still change a token, for merges in rank order.

    ``merges`` holds (left, right, whole), ``parts`` the two parts of each merged
    token, ``length`` its symbols. A merge reaches over its right part, and from
    there as far as any earlier merge that starts with a token ending that part.
    """
    reach_from: dict[int, int] = {}
    longest = 0
    for left, right, _ in merges:
        ending, beyond = right, reach_from.get(right, 0)
        while ending in parts:
            ending = parts[ending][1]
            beyond = max(beyond, reach_from.get(ending, 0))
        reach = length[right] + beyond
        reach_from[left] = max(reach_from.get(left, 0), reach)
        longest = max(longest, reach)
    return longest


class PairTable:
    """A hash table from pairs of tokens to ranks that looks up whole arrays."""

    def __init__(self, ranks: dict[int, int]):
        self._bits = max(4, 2 + len(ranks).bit_length())
        self._keys = np.full(1 << self._bits, -1, dtype=np.int64)
        self._values = np.full(1 << self._bits, _NONE, dtype=np.int64)
        keys, values = (np.fromiter(x, dtype=np.int64, count=len(ranks)) for x in (ranks.keys(), ranks.values()))
        at = self._place(keys)
        while len(keys):
            free = np.flatnonzero(self._keys[at] == -1)
            self._keys[at[free]] = keys[free]
            placed = self._keys[at] == keys
            self._values[at[placed]] = values[placed]
            keys, values, at = keys[~placed], values[~placed], (at[~placed] + 1) & (len(self._keys) - 1)

    def _place(self, keys: np.ndarray) -> np.ndarray:
        return (W.mix(keys.astype(np.uint64)) >> np.uint64(64 - self._bits)).astype(np.int64)

    def find(self, pairs: np.ndarray) -> np.ndarray:
        keys = pairs.ravel()
        at = self._place(keys)
        found = self._values[at]
        left = np.flatnonzero((self._keys[at] != keys) & (self._keys[at] != -1))
        found[self._keys[at] != keys] = _NONE
        while len(left):
            at[left] = (at[left] + 1) & (len(self._keys) - 1)
            here = self._keys[at[left]]
            hit = here == keys[left]
            found[left[hit]] = self._values[at[left[hit]]]
            left = left[~hit & (here != -1)]
        return found.reshape(pairs.shape)


class WordPairEncoder:
    """Encodes text with a vocabulary of lower-case words whose last symbol is marked.

    Text is composed (NFC), lower-cased letter by letter and cut into runs of
    letters, single digits and runs of other signs; white space only separates.
    Strings of special tokens become those tokens.
    """

    def __init__(self, file: str):
        stored = json.loads(file)
        vocabulary = stored["model"]["vocab"]
        self.names = [""] * (1 + max([*vocabulary.values(), *[t["id"] for t in stored["added_tokens"]]]))
        for name, i in vocabulary.items():
            self.names[i] = name
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        for name, i in self.special.items():
            self.names[i] = name
        self._at_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._pieces = regex.compile(stored["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        # The same words where newer letters occur: these are tried as other signs first.
        self._newer_pieces = regex.compile(
            "(?V1)" + self._pieces.pattern.replace(r"[\p{L}]", rf"[\p{{L}}--[{_NEWER}]]").replace(
                r"[\p{N}]", rf"[\p{{N}}--[{_NEWER}]]").replace(r"[^\s\p{L}\p{N}]", rf"(?:[^\s\p{{L}}\p{{N}}]|[{_NEWER}])")
        )
        self._longest_special = max(map(len, self.special), default=1)
        latin = self._pieces.pattern
        for name, characters in _LATIN.items():
            latin = latin.replace(name, characters)
        self._latin_pieces = re.compile(latin)
        letters = byte_letters()
        self._inner = [vocabulary[c] for c in letters]
        self._last = [vocabulary[c + WORD_END] for c in letters]
        self._rank: dict[int, int] = {}
        length = dict.fromkeys([*self._inner, *self._last], 1)
        parts, merges = {}, []
        for rank, pair in enumerate(stored["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self._rank.setdefault(a << 32 | b, rank << 32 | whole)
            merges.append((a, b, whole))
            parts.setdefault(whole, (a, b))
            length[whole] = length[a] + length[b]
        self._pairs = PairTable(self._rank)
        self._inner_ids, self._last_ids = np.array(self._inner), np.array(self._last)
        self._length = length
        self.lookahead = sufficient_lookahead(merges, parts, length)
        self.window = 2 * (self.lookahead + max(length.values()))
        self._words: dict[str, bytes] = {}

    def _merge(self, symbols: list[int]) -> list[int]:
        # Ranks of neighbouring pairs, each with the token they make in its low bits.
        rank = self._rank.get
        ranks = [rank(a << 32 | b, _NONE) for a, b in zip(symbols, symbols[1:])]
        while ranks:
            best = min(ranks)
            if best == _NONE:
                break
            i = ranks.index(best)
            symbols[i] = whole = best & 0xFFFFFFFF
            del symbols[i + 1], ranks[i]
            if i:
                ranks[i - 1] = rank(symbols[i - 1] << 32 | whole, _NONE)
            if i < len(ranks):
                ranks[i] = rank(whole << 32 | symbols[i + 1], _NONE)
        return symbols

    def _settled(self, symbols: list[int]) -> tuple[list[int], list[int]]:
        # The tokens of an unfinished word that are final, and the symbols after them.
        tokens, end = [], 0
        for token in self._merge(list(symbols)):
            if end + self._length[token] > len(symbols) - self.lookahead:
                break
            tokens.append(token)
            end += self._length[token]
        return tokens, symbols[end:]

    def _word(self, word: str) -> list[int]:
        return self.word_so_far(list(word.encode("utf-8", "replace")), over=True)[0]

    def normal(self, text: str) -> str:
        if text.isascii():
            return text.lower()
        # A capital sigma becomes the same letter everywhere in a word.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()
        return text.translate(NEWER_CAPITALS) if _HAS_NEWER_CAPITALS.search(text) else text

    def _learn_words(self, words: set[str]) -> None:
        """Remember the ids of ``words``, merging all words of one length together."""
        by_length: dict[int, tuple[list[str], list[bytes]]] = {}
        for word in words:
            data = word.encode("utf-8", "replace")
            if len(data) > TOGETHER:
                self._words[word] = array("I", self._word(word)).tobytes()
            else:
                names, found = by_length.setdefault(len(data), ([], []))
                names.append(word)
                found.append(data)
        for length, (names, found) in by_length.items():
            data = np.frombuffer(b"".join(found), dtype=np.uint8).reshape(-1, length)
            symbols = np.concatenate([self._inner_ids[data[:, :-1]], self._last_ids[data[:, -1:]]], axis=1)
            for rows, tokens in self._merge_together(symbols):
                ids, width = tokens.astype("<u4").tobytes(), 4 * tokens.shape[1]
                for i, row in enumerate(rows.tolist()):
                    self._words[names[row]] = ids[i * width : (i + 1) * width]

    def _merge_together(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        # Words of equal length, one per row. Every round merges the best pair of each
        # row, so rows stay equally long; rows without a pair left are done.
        ranks = self._pairs.find(symbols[:, :-1] << 32 | symbols[:, 1:])
        left = np.arange(len(symbols))
        while len(left):
            if symbols.shape[1] == 1:
                yield left, symbols
                return
            at = ranks.argmin(axis=1)
            best = ranks[np.arange(len(left)), at]
            go = best != _NONE
            if not go.all():
                yield left[~go], symbols[~go]
                left, symbols, ranks, at, best = left[go], symbols[go], ranks[go], at[go], best[go]
            row, column = np.arange(len(left)), np.arange(symbols.shape[1] - 1)
            symbols[row, at] = best & 0xFFFFFFFF
            symbols = np.where(column > at[:, None], symbols[:, 1:], symbols[:, :-1])
            ranks = np.where(column[:-1] >= at[:, None], ranks[:, 1:], ranks[:, :-1])
            for side in (at - 1, at):
                near = np.flatnonzero((side >= 0) & (side < ranks.shape[1]))
                pair = symbols[near, side[near]] << 32 | symbols[near, side[near] + 1]
                ranks[near, side[near]] = self._pairs.find(pair)

    def _words_of(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return (self._newer_pieces if _HAS_NEWER.search(text) else self._pieces).findall(text)
        return self._latin_pieces.findall(text)

    def _meet(self, lists: Iterable[list[str]]) -> None:
        if len(self._words) > REMEMBERED:
            self._words.clear()
        self._learn_words(set().union(*lists) - self._words.keys())

    def encode_many(self, texts: list[str | None]) -> list[bytes]:
        """The token ids of each text as unsigned 32-bit little-endian integers; none for null."""
        cut = []
        for text in texts:
            parts = [text or ""]
            if text and self._at_special and any(s in text for s in self.special):
                parts = self._at_special.split(text)
            # Special tokens stand at the odd places.
            cut.append([p if i % 2 else self._words_of(self.normal(p)) for i, p in enumerate(parts)])
        self._meet(found for parts in cut for found in parts[::2])
        known = self._words.__getitem__
        return [
            b"".join([array("I", [self.special[p]]).tobytes() if i % 2 else b"".join(map(known, p)) for i, p in enumerate(parts)])
            for parts in cut
        ]

    def encode(self, text: str | None) -> bytes:
        return self.encode_many([text])[0]

    def _final_parts(self, pieces: Iterable[str]) -> Iterator[list[str] | bytes]:
        """What no later text can change, as soon as that is certain: lists of whole words, or token ids.

        Between pieces this holds the last word, or of a long one what its lookahead
        covers, and a few characters that may yet compose or become a special token.
        """
        begun, word = "", LastWord(self)
        for piece in _ended(pieces):
            begun += piece or ""
            while self._at_special and any(s in begun for s in self.special):
                before, name, begun = self._at_special.split(begun, maxsplit=1)
                yield from word.read(before, ends=True)
                yield array("I", [self.special[name]]).tobytes()
            ready = len(begun) if piece is None else max(0, len(begun) - self._longest_special + 1)
            yield from word.read(begun[:ready], ends=piece is None)
            begun = begun[ready:]

    def encode_streams(self, texts: Iterable[Iterable[str]]) -> Iterator[tuple[int, bytes]]:
        """Encode many texts, each arriving in pieces: the text's place and its next token ids, in order.

        The words of about ``GATHERED`` characters are merged together, whichever texts they are from.
        """
        held: list[tuple[int, list[str] | bytes]] = []
        size = 0

        def flush() -> Iterator[tuple[int, bytes]]:
            self._meet(part for _, part in held if isinstance(part, list))
            known = self._words.__getitem__
            for at, part in held:
                yield at, b"".join(map(known, part)) if isinstance(part, list) else part
            held.clear()

        def counted(pieces: Iterable[str]) -> Iterator[str]:
            nonlocal size
            for piece in pieces:
                size += len(piece)
                yield piece

        for at, pieces in enumerate(texts):
            for part in self._final_parts(counted(pieces)):
                held.append((at, part))
                if size >= GATHERED:
                    yield from flush()
                    size = 0
        yield from flush()

    def encode_stream(self, pieces: Iterable[str]) -> Iterator[bytes]:
        """The token ids of one text that arrives in pieces of any length, each as soon as it is final."""
        for part in self._final_parts(pieces):
            if isinstance(part, list):
                self._meet([part])
                part = b"".join(map(self._words.__getitem__, part))
            if part:
                yield part

    def word_so_far(self, data: list[int], over: bool) -> tuple[list[int], list[int]]:
        """The final tokens of a word's bytes, and the bytes after them; all tokens if the word is ``over``."""
        # The last byte may yet end the word, so it stays until then.
        inner, tokens, held, at = [self._inner[b] for b in data[:-1]], [], [], 0
        while len(inner) - at + len(held) > self.window:
            take = self.window - len(held)
            done, held = self._settled(held + inner[at : at + take])
            tokens += done
            at += take
        if over:
            return tokens + self._merge([*held, *inner[at:], self._last[data[-1]]]), []
        return tokens, data[len(data) - 1 - len(held) - len(inner) + at :]

    def decode(self, ids: bytes) -> str:
        """Token names with one space between them, the form of a vocabulary without a decoder."""
        return " ".join(map(self.names.__getitem__, memoryview(ids).cast("I").tolist()))

    def decode_names(self, parts: Iterable[bytes]) -> Iterator[str]:
        """:meth:`decode` for ids that arrive in parts."""
        between = ""
        for part in filter(None, parts):
            yield between + self.decode(part)
            between = " "

    def decode_stream(self, ids: Iterable[int]) -> Iterator[str]:
        """Readable text, piece by piece: whole characters only, and a space after each word."""
        letters = {c: b for b, c in enumerate(byte_letters())}
        state = codecs.getincrementaldecoder("utf-8")("replace")
        special = set(self.special.values())
        for i in ids:
            name = self.names[i]
            ends = name.endswith(WORD_END)
            data = name.encode() if i in special else bytes(letters[c] for c in name.removesuffix(WORD_END))
            text = state.decode(data, final=ends) + " " * ends
            if text:
                yield text
        if rest := state.decode(b"", final=True):
            yield rest


class LastWord:
    """Cuts one text into final parts, keeping the word that may still go on."""

    def __init__(self, coder: WordPairEncoder):
        self._coder = coder
        self._raw = self._text = ""
        # Inside a long word: what it consists of, and its bytes that are not in a final token yet.
        self._kind: regex.Pattern | None = None
        self._bytes: list[int] = []

    def read(self, more: str, ends: bool) -> Iterator[list[str] | bytes]:
        """The parts that ``more`` text makes final; all of them if the text ``ends`` with it."""
        raw = self._raw + more
        cut = len(raw) if ends else max((m.start() for m in _SAFE.finditer(raw, max(0, len(raw) - 64))), default=0)
        self._text += self._coder.normal(raw[:cut])
        self._raw = raw[cut:]
        if self._kind:
            yield from self._go_on(ends)
        if self._kind:
            return
        text = self._text
        whole = len(text) if ends else 1 + max(text.rfind(" "), text.rfind("\n"))
        if whole:
            yield self._coder._words_of(text[:whole])
        self._text = text[whole:]
        if len(self._text) > self._coder.window:
            yield from self._enter()

    def _enter(self) -> Iterator[list[str] | bytes]:
        # A long stretch without a space: all words but the last are final, unless that is the
        # one letter after an apostrophe, which a second letter may join to it.
        words = self._coder._words_of(self._text)
        if not words:
            self._text = ""
            return
        last = words.pop()
        start = self._text.rfind(last)
        if words and words[-1] == "'" and len(last) == 1:
            start = self._text.rfind("'", 0, start)
            words.pop()
        yield words
        self._text = self._text[start:]
        if len(self._text) > self._coder.window:
            self._kind = next((kind for kind in _GROWING if kind.fullmatch(last)), None)
            if self._kind:
                yield from self._go_on(False)

    def _go_on(self, ends: bool) -> Iterator[bytes]:
        found = self._kind.match(self._text)
        if found:
            self._bytes += found[0].encode("utf-8", "replace")
            self._text = self._text[found.end() :]
        over = ends or bool(self._text)
        tokens, self._bytes = self._coder.word_so_far(self._bytes, over)
        if over:
            self._kind = None
        yield array("I", tokens).tobytes()


def _ended(pieces: Iterable[str]) -> Iterator[str | None]:
    yield from pieces
    yield None


@lru_cache(maxsize=2)
def encoder(file: str) -> WordPairEncoder:
    """The encoder for the contents of a vocabulary file, built once per process."""
    return WordPairEncoder(file)


def _steps(text: str | None) -> Iterator[str]:
    for at in range(0, len(text or ""), STEP):
        yield text[at : at + STEP]


def _coder(file):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(file.value)
        for batch in batches:
            for part in W.slices(batch, "text"):
                texts = part.column("text").to_pylist()
                ids: list[list[bytes]] = [[] for _ in texts]
                for at, tokens in coder.encode_streams(map(_steps, texts)):
                    ids[at].append(tokens)
                yield pa.record_batch(
                    {
                        "rest": part.column("rest"),
                        "ids": pa.array([b"".join(i) for i in ids], type=pa.binary()),
                        "decoded": pa.array(["".join(coder.decode_names(i)) for i in ids], type=pa.string()),
                    }
                )

    return code


def encode_documents(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """``docs`` with ``text`` replaced by its token ids and what they decode to.

    ``ids`` (binary) holds unsigned 32-bit little-endian integers, ``decoded`` the
    names of the tokens with one space between them. Null, empty and blank texts
    have no tokens and decode to an empty string. Columns of those two names are
    replaced; all others pass through, and repeated rows are encoded each.
    """
    added = {"ids", "decoded"}
    others = [c for c in docs.columns if c != "text" and c not in added]
    with open(vocabulary_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    rows = docs.select(
        F.struct(F.lit(0).alias("row"), *[F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(others)]).alias("rest"),
        F.col("text").cast("string").alias("text"),
    )
    result = StructType([rows.schema["rest"]]).add("ids", "binary").add("decoded", "string")
    return rows.mapInArrow(_coder(shared), result).select(
        *[F.col(f"rest.c{i}").alias(c) for i, c in enumerate(others)], "ids", "decoded"
    )


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token count, with digests of its token ids and of what they decode to."""
    docs = spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet").select("doc_id", "text")
    return encode_documents(docs, f"{os.environ['TOKENIZER_DIR']}/{WORD_FILE}").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
