"""Count a byte-pair tokenizer's tokens with a compiled finite-state transducer.

The tokenizer's vocabulary is compiled into a deterministic transducer: reading a character moves it to the next
state and emits the change in the number of tokens. This works because the last token of a
byte-pair encoding is the only one that fits what stands before it, so a state needs to
hold only what a later token could still reach back to. States are compiled when a text first
needs them.

Before white space the transducer forgets what came before. A text is therefore cut into chunks that
are counted on their own: each chunk maps what is open at its start to a count and what is open at its
end, and these maps are composed pairwise like the sums of a prefix scan.
"""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from .texts import utf8

CHUNK_BYTES = 1 << 20
#: Compiled states and counted parts that a worker keeps at a time.
_STATES = 500_000
_PARTS_KNOWN = 1_000_000
_SIGNS = b".,!?;:%$&*#|"

#: UTF-8 forms of the white space beyond ASCII.
_WIDE_SPACE = rb"\xc2[\x85\xa0]|\xe1\x9a\x80|\xe2\x80[\x80-\x8a\xa8\xa9\xaf]|\xe2\x81\x9f|\xe3\x80\x80"
_HAS_WIDE_SPACE = re.compile(_WIDE_SPACE)
_PARTS = re.compile(rb"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+")
_WIDE_PARTS = re.compile(rb"(?:[ \t-\r]|%b)*(?:(?!%b)[^ \t-\r])+|(?:[ \t-\r]|%b)+" % ((_WIDE_SPACE,) * 3))


class ChunkMap(NamedTuple):
    """What a chunk of text adds to its neighbours: text still open at its start, the tokens between, and text
    still open at its end. A chunk without a place that is sure to part words has no ``inner``."""

    head: bytes
    inner: int | None
    tail: bytes


class _Merges:
    """The byte-pair encoding of one word, read byte by byte.

    A state lists the places that a token yet to end may start from: the bytes since then, the token that
    ends there, and how many tokens fewer there were.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list):
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in merges]
        pairs = [tuple(bytes(byte[c] for c in side) for side in pair) for pair in pairs]
        self.rank = {pair: i for i, pair in enumerate(pairs)}
        self.parts = {a + b: (a, b) for a, b in reversed(pairs)}
        self.tokens = {bytes([b]) for b in range(256)} | set(self.parts)
        self.starts = {t[:i] for t in self.tokens for i in range(1, len(t) + 1)}
        self.fits = lru_cache(maxsize=1_000_000)(self._fits)

    def _edge(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """Tokens that stood at one edge of a token while it grew, and when each was merged away."""
        edge, until = [], float("inf")
        while True:
            edge.append((token, until))
            if token not in self.parts:
                return edge
            until = self.rank[self.parts[token]]
            token = self.parts[token][side]

    def _fits(self, left: bytes, right: bytes) -> bool:
        """Whether two tokens can stand side by side: no merge across them came first."""
        rights = self._edge(right, 0)
        for a, a_until in self._edge(left, 1):
            for b, b_until in rights:
                at = self.rank.get((a, b))
                if at is not None and at < a_until and at <= b_until:
                    return False
        return True

    def read(self, state: tuple, byte: bytes) -> tuple[tuple, int]:
        """The state after one more byte, and the change in the number of tokens."""
        grown = [(since + byte, before, fewer) for since, before, fewer in state if since + byte in self.starts]
        token, fewer = next((since, fewer) for since, before, fewer in grown
                            if since in self.tokens and (before == b"" or self.fits(before, since)))
        change = 1 - fewer
        return (*((since, before, fewer + change) for since, before, fewer in grown), (b"", token, 0)), change


_NEW_WORD = ((b"", b"", 0),)


class _State(NamedTuple):
    """What is open: a run of letters, numbers, other signs or white space, or a clitic like ``'re``."""

    kind: str
    word: tuple = _NEW_WORD
    held: str = ""


_IDLE = _State("")


class _Node(dict):
    """A compiled state: the next node and the tokens emitted for each character met so far."""

    __slots__ = ("state", "owner")

    def __init__(self, state: _State, owner: Transducer):
        super().__init__()
        self.state, self.owner = state, owner

    def __missing__(self, char: str) -> tuple[_Node, int]:
        after, n = self.owner.compile(self.state, char)
        self[char] = step = self.owner.node(after), n
        return step


class Transducer:
    """Number of tokens of a text for a byte-level tokenizer that parts words as its pattern does.

    The pattern keeps the clitics ``'s 't 're 've 'm 'll 'd`` apart, and runs of letters, numbers and other
    signs, each with one space before it; white space before that is a run of its own.
    """

    def __init__(self, tokenizer_json: str):
        data = json.loads(tokenizer_json)
        self.merges = _Merges(data["model"]["vocab"], data["model"]["merges"])
        special = sorted((t["content"] for t in data["added_tokens"]), key=len, reverse=True)
        self.special = re.compile(b"|".join(re.escape(s.encode()) for s in special) or rb"(?!)")
        self.forget()

    def forget(self) -> None:
        """Drop all compiled states; they come back when needed."""
        self.nodes: dict[_State, _Node] = {}
        self.known: dict[bytes, int] = {}

    def node(self, state: _State) -> _Node:
        """The one node of a state."""
        found = self.nodes.get(state)
        if found is None:
            found = self.nodes[state] = _Node(state, self)
        return found

    @staticmethod
    def _kind(char: str) -> str:
        category = unicodedata.category(char)[0]
        if category == "Z" or char in "\t\n\v\f\r\x85":
            return "space"
        return category if category in "LN" else "other"

    def _read(self, word: tuple, text: str) -> tuple[tuple, int]:
        total = 0
        for byte in text.encode():
            word, change = self.merges.read(word, bytes([byte]))
            total += change
        return word, total

    def _open(self, char: str) -> tuple[_State, int]:
        kind = self._kind(char)
        if kind == "space":
            return _State("space", held=char), 0
        if char == "'":
            return _State("clitic", held=char), 0
        word, n = self._read(_NEW_WORD, char)
        return _State(kind, word), n

    def _settle(self, state: _State) -> tuple[_State, int]:
        """Turn a clitic that did not come about into the sign and letter that it is."""
        word, n = self._read(_NEW_WORD, "'")
        if len(state.held) == 1:
            return _State("other", word), n
        word, more = self._read(_NEW_WORD, state.held[1:])
        return _State("L", word), n + more

    def compile(self, state: _State, char: str) -> tuple[_State, int]:
        """The next state and the tokens emitted when ``char`` follows."""
        kind = self._kind(char)
        if state.kind == "clitic":
            held = state.held + char
            if held in ("'s", "'t", "'m", "'d", "'re", "'ve", "'ll"):
                return _IDLE, self._read(_NEW_WORD, held)[1]
            if held in ("'r", "'v", "'l"):
                return _State("clitic", held=held), 0
            settled, n = self._settle(state)
            after, more = self.compile(settled, char)
            return after, n + more
        if state.kind == "space":
            if kind == "space":
                word, n = self._read(state.word, state.held)
                return _State("space", word, char), n
            if state.held == " ":
                word, n = self._read(_NEW_WORD, " " + char)
                return _State(kind, word), n
            after, n = self._open(char)
            return after, n + self._read(_NEW_WORD, state.held)[1]
        if state.kind == kind:
            word, n = self._read(state.word, char)
            return _State(kind, word), n
        return self._open(char)

    def _finish(self, state: _State) -> int:
        """Tokens still to come when the text ends here."""
        if state.kind == "clitic":
            return self._settle(state)[1]
        return self._read(state.word, state.held)[1] if state.kind == "space" else 0

    def run(self, text: bytes) -> int:
        """Tokens of a text without special strings, read from its start."""
        node, total = self.node(_IDLE), 0
        for char in text.decode():
            node, n = node[char]
            total += n
        return total + self._finish(node.state)

    def part(self, text: bytes) -> int:
        """Tokens of white space with the word after it, remembered."""
        n = self.known.get(text)
        if n is None:
            if len(self.nodes) >= _STATES:
                self.forget()
            if len(self.known) >= _PARTS_KNOWN:
                self.known.clear()
            core = text.rstrip(_SIGNS)
            # Signs after a letter begin a word of their own.
            apart = core != text and core[-1:].isalnum()
            n = self.known[text] = self.part(core) + self.part(text[len(core):]) if apart else self.run(text)
        return n

    def whole(self, text: bytes) -> int:
        """Tokens of a text that starts and ends where words do."""
        parts = (_WIDE_PARTS if _HAS_WIDE_SPACE.search(text) else _PARTS).findall(text)
        return sum(map(self.part, parts))

    def chunk(self, text: bytes) -> ChunkMap:
        """What a chunk adds, whatever stands before and after it."""
        parts = (_WIDE_PARTS if _HAS_WIDE_SPACE.search(text) else _PARTS).findall(text)
        if len(parts) < 3:
            return ChunkMap(text, None, b"")
        return ChunkMap(parts[0], sum(map(self.part, parts[1:-1])), parts[-1])

    def compose(self, left: ChunkMap, right: ChunkMap) -> ChunkMap:
        """The map of two neighbouring chunks."""
        if left.inner is not None and right.inner is not None:
            between = self.whole(left.tail + right.head)
            return ChunkMap(left.head, left.inner + between + right.inner, right.tail)
        if left.inner is not None:
            more = self.chunk(left.tail + right.head)
            if more.inner is None:
                return ChunkMap(left.head, left.inner, more.head)
            return ChunkMap(left.head, left.inner + self.part(more.head) + more.inner, more.tail)
        more = self.chunk(left.head + right.head)
        if right.inner is None:
            return more
        if more.inner is None:
            return ChunkMap(more.head, right.inner, right.tail)
        return ChunkMap(more.head, more.inner + self.part(more.tail) + right.inner, right.tail)

    def count(self, text: bytes, chunk_bytes: int = CHUNK_BYTES) -> int:
        """Tokens of a whole text; a special string in it is one token."""
        segments = self.special.split(text)
        return len(segments) - 1 + sum(self._count_segment(s, chunk_bytes) for s in segments)

    def _count_segment(self, text: bytes, chunk_bytes: int) -> int:
        if len(text) <= chunk_bytes:
            return self.whole(text)
        cuts = [0]
        while cuts[-1] < len(text):
            cut = min(cuts[-1] + chunk_bytes, len(text))
            while cut < len(text) and text[cut] & 0xC0 == 0x80:  # not inside a character
                cut += 1
            cuts.append(cut)
        maps = [self.chunk(text[a:b]) for a, b in pairwise(cuts)]
        while len(maps) > 1:
            maps = [self.compose(*maps[i:i + 2]) if i + 1 < len(maps) else maps[i] for i in range(0, len(maps), 2)]
        return self.whole(maps[0].head) + (maps[0].inner or 0) + self.whole(maps[0].tail)


@lru_cache(maxsize=1)
def _transducer(tokenizer_json) -> Transducer:
    return Transducer(tokenizer_json.value)


def count_tokens(text: Column, tokenizer_path: str) -> Column:
    """Tokens of a whole text, without begin, end or added tokens; a null text has none."""
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = SparkSession.getActiveSession().sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        transducer = _transducer(shared)
        return pa.array([transducer.count(t) for t in utf8(texts)], pa.int64())

    return count(text.cast("string"))
