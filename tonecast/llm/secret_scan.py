"""Secrets in texts: rules looked up in a trigram index, then verified with their patterns.

Every batch of texts gets an inverted index from trigrams to texts. A rule's pattern says which
trigrams a match must contain, as alternatives of sets; postings are intersected for each set and
united over the alternatives, and only texts that are left run the pattern. A rule without
mandatory trigrams runs on every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cached_property
from re import _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonecast.llm.tables import map_texts

# Bytes of text indexed at a time.
BLOCK = 1 << 22
# Strings followed side by side while reading a pattern.
MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Matches whose ``group`` has under ``least`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    any_case: bool = False

    @cached_property
    def regex(self) -> re.Pattern:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.any_case else 0))

    @cached_property
    def trigrams(self) -> list[frozenset[bytes]]:
        return mandatory_trigrams(self.pattern)


# What follows a private key's first line, and nothing else: headers, long lines of base64, one last
# line that may be short, a checksum and the key's last line. Where that is missing, short lines count
# only as whole ones right below the others, so that a word after an empty line stays. Line breaks may
# be escaped, and lines quoted.
KEY_GAP = r"""(?:\s|\\[nr]|["'+,>#*|])++"""
KEY_NEXT = r"""(?=[\t\x20"'+,]*(?:[\r\n]|\\[nr]))(?!\s*?\n[^\S\n]*\n)""" + KEY_GAP
KEY_HEADER = rf"{KEY_GAP}(?:Proc-Type|DEK-Info|Version|Comment|Charset|Hash):[^\n\\]*+"
KEY_LONG = rf"{KEY_GAP}[A-Za-z0-9+/]{{40,}}+={{0,2}}"
KEY_SUM = rf"(?:{KEY_GAP}=[A-Za-z0-9+/]{{4}}(?![A-Za-z0-9+/=]))?"
KEY_BODY = (
    rf"(?:{KEY_HEADER})*+(?:"
    rf"(?:{KEY_LONG})++(?:{KEY_GAP}[A-Za-z0-9+/]++={{0,2}})?{KEY_SUM}{KEY_GAP}"
    r"-----END [A-Z ]*PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:{KEY_LONG}"
    rf"""|{KEY_NEXT}[A-Za-z0-9+/]++={{0,2}}(?=[\t ]*(?:[\r\n\\"'<]|\Z)))*+{KEY_SUM})""")

# Public formats of common credentials. The first three are general; the others are the fixed
# prefixes that issuers publish so that scanners can find their keys.
RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", group=2, least=8, any_case=True),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY(?: BLOCK)?-----" + KEY_BODY),
    Rule("repository", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def mandatory_trigrams(pattern: str) -> list[frozenset[bytes]]:
    """Alternatives of trigram sets (lower case): a match contains all of at least one set. An
    empty set means that the pattern demands nothing."""
    sets = _sets(parser.parse(pattern))
    return [s for s in sets if not any(other < s for other in sets)]


def _sets(items) -> set[frozenset[bytes]]:
    """Follow the strings that the pattern can spell in one piece; where it gets open-ended, add
    their trigrams to what is demanded so far and start anew."""
    demanded, strings = {frozenset()}, {""}

    def close() -> None:
        nonlocal demanded, strings
        grams = {frozenset(s[i:i + 3].encode() for i in range(len(s) - 2)) for s in strings}
        demanded = {d | g for d in demanded for g in grams}
        strings = {""}

    for item in items:
        spelled = _strings([item])
        if spelled is not None and len(spelled) * len(strings) <= MOST_STRINGS:
            strings = {a + b for a in strings for b in spelled}
            continue
        close()
        kind, value = item
        if kind is parser.SUBPATTERN:
            inner = _sets(value[3])
        elif kind is parser.BRANCH:
            inner = set().union(*(_sets(branch) for branch in value[1]))
        elif kind in (parser.MAX_REPEAT, parser.MIN_REPEAT) and value[0] > 0:
            inner = _sets(value[2])
        else:
            continue
        demanded = {d | i for d in demanded for i in inner}
    close()
    return demanded


def _strings(items) -> set[str] | None:
    """All strings, in lower case, that a piece of a pattern can match, if they are few."""
    strings = {""}
    for kind, value in items:
        if kind is parser.LITERAL:
            more = {chr(value).lower()}
        elif kind is parser.IN and all(k is parser.LITERAL for k, _ in value):
            more = {chr(v).lower() for _, v in value}
        elif kind is parser.SUBPATTERN:
            more = _strings(value[3])
        elif kind is parser.BRANCH:
            each = [_strings(branch) for branch in value[1]]
            more = None if None in each else set().union(*each)
        elif kind is parser.MAX_REPEAT and value[:2] == (0, 1):
            more = _strings(value[2])
            more = more and more | {""}
        else:
            return None
        if more is None or len(more) * len(strings) > MOST_STRINGS:
            return None
        strings = {a + b for a in strings for b in more}
    return strings


class TrigramIndex:
    """Postings of a batch of texts for the trigrams that the rules ask for."""

    def __init__(self, rules: tuple[Rule, ...]) -> None:
        self.rules = rules
        grams = sorted({g for rule in rules for s in rule.trigrams for g in s})
        self.number = {gram: i for i, gram in enumerate(grams)}
        self.slot = np.full(1 << 24, -1, np.int16)
        for gram, i in self.number.items():
            self.slot[int.from_bytes(gram, "big")] = i
        self.lower = np.frombuffer(bytes(range(256)).lower(), np.uint8)

    def postings(self, texts: pa.Array) -> np.ndarray:
        """``[trigram, text]``: whether the text has the trigram, in either case."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        starts = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
        held = np.zeros((len(self.number), len(texts)), bool)
        for at in range(starts[0], starts[-1], BLOCK):
            block = self.lower[np.frombuffer(data, np.uint8, min(BLOCK + 2, starts[-1] - at), at)]
            code = block.astype(np.int32)
            found = self.slot[(code[:-2] << 16) | (code[1:-1] << 8) | code[2:]]
            places = np.flatnonzero(found >= 0)
            text = np.searchsorted(starts, places + at, "right") - 1
            whole = places + at + 3 <= starts[text + 1]
            held[found[places[whole]], text[whole]] = True
        return held

    def candidates(self, rule: Rule, held: np.ndarray) -> np.ndarray:
        """The texts that may match a rule."""
        some = np.zeros(held.shape[1], bool)
        for grams in rule.trigrams:
            some |= held[[self.number[g] for g in grams]].all(axis=0)
        return np.flatnonzero(some)

    def scan(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """``(start, rule number, end)`` of every secret, by text and in order."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        held = self.postings(texts)
        for number, rule in enumerate(self.rules):
            for i in self.candidates(rule, held).tolist():
                for match in rule.regex.finditer(texts[i].as_py() or ""):
                    if len(match[rule.group]) >= rule.least:
                        found[i].append((match.start(), number, match.end()))
        return [sorted(spans) for spans in found]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> Column:
    """The secrets of every text: a struct column over ``docs.text`` with ``spans``, an array of
    ``kind, start, end`` by start and then by the order of the rules. Offsets count characters,
    ends are exclusive; spans of different kinds may overlap. Null and empty texts have none."""
    index: list[TrigramIndex] = []

    def rows(texts: pa.Array) -> list[tuple]:
        if not index:
            index.append(TrigramIndex(rules))
        return [([{"kind": rules[number].kind, "start": start, "end": end}
                  for start, number, end in spans],) for spans in index[0].scan(texts)]

    return map_texts(docs.sparkSession.sparkContext, rows,
                     "spans array<struct<kind:string,start:int,end:int>>", docs["text"])


def redacted(text: str, spans: list[tuple[int, int, int]], mask: str) -> str:
    """The text with every run of overlapping secrets replaced by ``mask``."""
    parts, done = [], 0
    for start, _, end in spans:
        if start >= done:
            parts += [text[done:start], mask]
        done = max(done, end)
    return "".join(parts) + text[done:]


def without_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES,
                    mask: str = "[secret]") -> DataFrame:
    """The documents with their secrets masked; all rows and columns stay, and ``n_chars``, where
    there is one, follows the new text."""
    index: list[TrigramIndex] = []

    def rows(texts: pa.Array) -> list[tuple]:
        if not index:
            index.append(TrigramIndex(rules))
        return [(redacted(texts[i].as_py(), spans, mask) if spans else None,)
                for i, spans in enumerate(index[0].scan(texts))]

    changed = map_texts(docs.sparkSession.sparkContext, rows, "text string", docs["text"])["text"]
    records = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("record"),
                          changed.alias("changed"))
    new = {"text": F.coalesce("changed", "record.text"),
           "n_chars": F.when(F.col("changed").isNull(), F.col("record.n_chars"))
                       .otherwise(F.length("changed")) if "n_chars" in docs.columns else None}
    return records.select(*[new[c].alias(c) if c in new else F.col(f"record.`{c}`")
                            for c in docs.columns])
