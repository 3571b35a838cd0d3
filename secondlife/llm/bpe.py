"""Byte-pair encoding with a tokenization automaton.

The merges of a tokenizer file are compiled in order, each as a gadget that adds one
token between the states that its two parts joined, and forbids the parts to stand there
side by side from then on.  The states of the finished automaton are the last token read,
so a row of tokens is the right encoding exactly if every transition in it exists.  Words
are encoded by following transitions, longest token first; transitions enter the table when
a text first needs them, as the full table has vocabulary x vocabulary entries.  Ids are
decoded by emitting the labels of their arcs.
"""

from __future__ import annotations

import json
import re
import unicodedata
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from secondlife.llm.tables import broadcast_by_value, in_small_batches

WORD_END = "</w>"
#: Encodings of words that a Python worker remembers; a full memory is emptied, never refused.
REMEMBERED_WORDS, REMEMBERED_CHARS = 600_000, 60
#: White space of Python's str.split() that Unicode doesn't count as such.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Letters and numbers added after Unicode 16, which the tokenizers library still splits off as symbols.
SYMBOLS_YET = re.compile(
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2\ua7f1\uab6c-\uab6d"
    "\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb"
    "\U00011de0-\U00011de9\U00011df1\U0001246f\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8"
    "\U00016ebb-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    "\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff\U0001e6c0-\U0001e6de"
    "\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff"
    "\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U00033479\U0003d000-\U0003fc3f]")
#: Lower case of letters that the library knows and Python 3.13 doesn't.
NEWER_LOWER_CASE = {0x1C89: 0x1C8A, 0xA7CB: 0x264, 0xA7CC: 0xA7CD, 0xA7CE: 0xA7CF, 0xA7D2: 0xA7D3, 0xA7D4: 0xA7D5, 0xA7DA: 0xA7DB,
                    0xA7DC: 0x19B, **{c: c + 0x20 for c in range(0x10D50, 0x10D66)}, **{c: c + 0x1B for c in range(0x16EA0, 0x16EB9)}}


def byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + n) for n, b in enumerate(others)}


class MergeAutomaton:
    """Automaton over tokens, numbered by age: first the letters, then one for each merge."""

    def __init__(self, letters: list[str], merges: list[tuple[str, str]]):
        self.labels = list(letters)
        self.first, self.second = [-1] * len(letters), [-1] * len(letters)
        self.joined: dict[tuple[int, int], int] = {}
        self.transitions: dict[tuple[int, int], bool] = {}
        number = {label: n for n, label in enumerate(letters)}
        self.spelling: dict = {letter: {"": n} for letter, n in number.items()}
        for left, right in merges:
            self._add_gadget(number, left, right)

    def _add_gadget(self, number: dict[str, int], left: str, right: str) -> None:
        a, b, new = number[left], number[right], len(self.labels)
        reachable = self._adjacent(a, b, new)
        self.labels.append(left + right)
        self.first.append(a)
        self.second.append(b)
        number[left + right] = new
        if reachable:
            self.joined[a, b] = new
            letters = [*(left + right).removesuffix(WORD_END)]
            if right.endswith(WORD_END):
                letters[-1] += WORD_END
            node = self.spelling
            for letter in letters:
                node = node.setdefault(letter, {})
            node[""] = new

    def _adjacent(self, a: int, b: int, until: int) -> bool:
        """Whether ``b`` can follow ``a`` under the gadgets older than ``until``: takes the newest apart, one by one.

        Where a merge could take the letters between ``a`` and ``b`` or those within ``b``,
        the pair further left wins, so gadgets as old as ``b`` itself count against it.
        """
        while self.joined.get((a, b), until) >= until:
            if self.first[max(a, b)] < 0:
                return True
            if a > b:
                a, until = self.second[a], a
            else:
                b, until = self.first[b], b + 1
        return False

    def step(self, state: int, token: int) -> bool:
        """Whether the transition from ``state`` (the token before; -1 at a word's start) by ``token`` exists."""
        if state < 0:
            return True
        known = self.transitions.get((state, token))
        if known is None:
            if len(self.transitions) > 4 * REMEMBERED_WORDS:
                self.transitions.clear()
            known = self.transitions[state, token] = self._adjacent(state, token, len(self.labels))
        return known

    def encode(self, word: str) -> list[int]:
        """Tokens of a word given as letters; the last letter carries the word's end."""
        letters = [*word[:-1], word[-1] + WORD_END]
        path, open_choices, dead = [], [self._starting(letters, 0)], set()
        at, state = 0, -1
        while True:
            choices = open_choices[-1]
            while choices:
                end, token = choices.pop()
                if (end, token) not in dead and self.step(state, token):
                    path.append((at, state, end, token))
                    if end == len(letters):
                        return [token for *_, token in path]
                    at, state = end, token
                    open_choices.append(self._starting(letters, at))
                    break
            else:
                at, state, end, token = path.pop()
                dead.add((end, token))
                open_choices.pop()

    def _starting(self, letters: list[str], at: int) -> list[tuple[int, int]]:
        """Ends and numbers of the tokens that start at a letter, the longest last."""
        node, found = self.spelling, []
        while at < len(letters) and (node := node.get(letters[at])) is not None:
            at += 1
            if (token := node.get("")) is not None:
                found.append((at, token))
        return found


def _remember(known: dict[str, bytes], text: str, packed: bytes) -> bytes:
    if len(text) <= REMEMBERED_CHARS:
        if len(known) >= REMEMBERED_WORDS:
            known.clear()
        known[text] = packed
    return packed


class Tokenizer:
    """A tokenizer file whose words are split before encoding and end in ``</w>``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        steps = [n["type"] for n in (spec["normalizer"] or {}).get("normalizers", [])]
        if steps != ["NFC", "Replace", "Lowercase"] or spec["model"].get("end_of_word_suffix") != WORD_END or spec["decoder"]:
            raise ValueError(f"{path} is not a lower-case BPE vocabulary with word ends")
        self.vocabulary = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in spec["model"]["merges"]]
        self.pattern = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"].replace(r"\s", WHITE_SPACE)
        self._ready = False

    def __getstate__(self):
        return {k: self.__dict__[k] for k in ("vocabulary", "special", "merges", "pattern")} | {"_ready": False}

    def _compile(self) -> None:
        letters = byte_letters()
        self._letters = letters
        self.automaton = MergeAutomaton([*letters.values(), *(x + WORD_END for x in letters.values())], self.merges)
        self._ids = [self.vocabulary[label] for label in self.automaton.labels]
        self._words = regex.compile(self.pattern)
        self._specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self._of_word: dict[str, bytes] = {}
        self._of_chunk: dict[str, bytes] = {}
        self._ready = True

    def labels(self) -> pa.Array:
        """The label of each id."""
        found = {i: label for label, i in (self.vocabulary | self.special).items()}
        return pa.array([found.get(i) for i in range(max(found) + 1)], pa.string())

    def _encode_word(self, word: str) -> bytes:
        tokens = self.automaton.encode(word.encode().decode("latin-1").translate(self._letters))
        return array("i", [self._ids[token] for token in tokens]).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        words = self._words.findall(chunk)
        if not chunk.isascii():
            chunk = chunk.translate(NEWER_LOWER_CASE)
            words = [chunk[found.start():found.end()] for found in self._words.finditer(SYMBOLS_YET.sub("\ufffd", chunk))]
        return b"".join([self._of_word.get(word) or _remember(self._of_word, word, self._encode_word(word)) for word in words])

    def encode(self, text: str) -> bytes:
        """Ids of ``text`` as packed 32-bit integers."""
        if not self._ready:
            self._compile()
        packed = []
        for n, part in enumerate(self._specials.split(text) if self._specials else [text]):
            if n % 2:
                packed.append(np.int32(self.special[part]).tobytes())
                continue
            # Lower case letter by letter: Python alone treats a final sigma apart.
            part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            chunks = regex.split(f"[{WHITE_SPACE}]+", part) if SEPARATORS.search(part) else part.split()
            known = self._of_chunk
            packed += [known.get(chunk) or _remember(known, chunk, self._encode_chunk(chunk)) for chunk in chunks]
        return b"".join(packed)


def with_token_ids(docs: DataFrame, tokenizer: Tokenizer, text_column: str = "text", ids_column: str = "token_ids") -> DataFrame:
    """``docs`` with the ids of every whole text (``array<int>``); an existing ``ids_column`` is replaced.

    Null and empty texts have no ids.  Special tokens written in a text get their own ids.
    """
    docs = in_small_batches(docs).drop(ids_column)
    shared, at = broadcast_by_value(docs.sparkSession, tokenizer), docs.columns.index(text_column)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [shared.value.encode(text or "") for text in batch.column(at).to_pylist()]
            ends = np.cumsum([0, *(len(p) // 4 for p in packed)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], names=[*batch.schema.names, ids_column])

    return docs.mapInArrow(encode, T.StructType([*docs.schema, T.StructField(ids_column, T.ArrayType(T.IntegerType()))]))


def with_decoded_text(docs: DataFrame, tokenizer: Tokenizer, ids_column: str = "token_ids", text_column: str = "decoded") -> DataFrame:
    """``docs`` with the labels of its ids, joined by one space; an existing ``text_column`` is replaced.

    Null ids count as none.  Special tokens are kept.  An id outside the vocabulary is an error.
    """
    docs = in_small_batches(docs).drop(text_column)
    shared, at = docs.sparkSession.sparkContext.broadcast(tokenizer.labels()), docs.columns.index(ids_column)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(at)
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()], dtype=np.int32)
            words = pa.ListArray.from_arrays(pa.array(ends), shared.value.take(ids.flatten()))
            text = pc.binary_join(words, " ")
            yield pa.RecordBatch.from_arrays([*batch.columns, text], names=[*batch.schema.names, text_column])

    return docs.mapInArrow(decode, T.StructType([*docs.schema, T.StructField(text_column, T.StringType())]))
