"""Secrets in texts: known shapes, and random strings exposed by their token efficiency.

A BPE vocabulary spells language in tokens of three or four characters, but random characters in
tokens of one or two. So a long run of key characters with few characters per token is taken for a
secret, unless it has the shape of a digest or an identifier, which are random but harmless.

The scan is one pass over the texts, without a shuffle.
"""

import base64
import re
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from platewise.llm.arrays import as_structs
from platewise.llm.documents import with_fields
from platewise.llm.tasks import per_text

BYTE_BPE = "byte_bpe_50k.tiktoken"
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "random")

_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

_ASSIGNMENT = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.ASCII,
)
_MIN_ASSIGNED_CHARS = 8
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")

# Shapes that are random, or spelled in short tokens, and yet no secret.
_HARMLESS = re.compile(
    r"""
      (?:0x)? (?: [0-9a-f]+ | [0-9A-F]+ )                       # digests and addresses in hex
    | (?:[a-z]+[-_/])* [0-9a-fA-F]{8} (?:-[0-9a-fA-F]{4}){3} -[0-9a-fA-F]{12}       # UUIDs
    | [0-7][0-9A-HJKMNP-TV-Z]{25}                               # ULIDs
    | (?:md5|sha\d+) - .+                                       # integrity attributes
    | Qm[1-9A-HJ-NP-Za-km-z]{44}                                # content addresses
    """,
    re.VERBOSE,
)
_DIGEST_LABEL = re.compile(
    r"(?:md5|sha-?\d+|digest|checksum|etag)[\"']?[ :=]+[\"']?\Z", re.I
)
_LABEL_CHARS = 16
# One part of a name or path: a word or acronym, more words in camel case, perhaps a number.
_NAME_PART = re.compile(r"(?:[a-z]*|[A-Z]+)(?:[A-Z][a-z]{2,})*\d*")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_MAX_WORD_CHARS = 15

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
_SPANS = "array<struct<kind: string, start: long, end: long>>"

Span = tuple[str, int, int]


@dataclass(frozen=True)
class SecretScan:
    """A run of ``min_chars`` key characters is random at ``max_chars_per_token`` or fewer."""

    vocabulary_path: str
    min_chars: int = 20
    max_chars_per_token: float = 1.9

    @property
    def candidate_pattern(self) -> str:
        return rf"[A-Za-z0-9+/_-]{{{self.min_chars},}}={{0,2}}"


@lru_cache(maxsize=1)
def _encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, lines)
        }
    return tiktoken.Encoding(
        path, pat_str=_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def _pattern_spans(text: str) -> Iterator[Span]:
    for match in _ASSIGNMENT.finditer(text):
        if len(match[1]) >= _MIN_ASSIGNED_CHARS:
            yield "assign", *match.span()
    yield from (("access", *match.span()) for match in _ACCESS_KEY.finditer(text))
    yield from (("hex", *match.span()) for match in _HEX.finditer(text))


def _has_short_tokens(scan: SecretScan, *pieces: str) -> bool:
    encode = _encoding(scan.vocabulary_path).encode_ordinary
    tokens = sum(len(encode(piece)) for piece in pieces)
    return sum(map(len, pieces)) <= scan.max_chars_per_token * tokens


def _is_random_name(scan: SecretScan, name: str) -> bool:
    """Whether a string in the shape of a name has random letters where its words should be."""
    words = _WORD.findall(name)
    overlong = [word for word in words if len(word) > _MAX_WORD_CHARS]
    if overlong and any(_has_short_tokens(scan, piece) for piece in [name, *overlong]):
        return True
    # Signs, digits and capitals make short tokens in real names too, so only the words count.
    return sum(map(len, words)) >= scan.min_chars and _has_short_tokens(
        scan, *map(str.lower, words)
    )


def _is_random(scan: SecretScan, match: re.Match) -> bool:
    candidate, start = match[0], match.start()
    label = _DIGEST_LABEL.search(match.string, max(start - _LABEL_CHARS, 0), start)
    if label or _HARMLESS.fullmatch(candidate):
        return False
    if all(map(_NAME_PART.fullmatch, re.split("[-_/+=]", candidate))):
        return _is_random_name(scan, candidate)
    return _has_short_tokens(scan, candidate)


def _in_order(span: Span) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def _spans(scan: SecretScan, text: str) -> list[Span]:
    spans = sorted(_pattern_spans(text), key=_in_order)
    starts = [start for _, start, _ in spans]
    reached = list(accumulate((end for _, _, end in spans), max, initial=0))
    for match in re.finditer(scan.candidate_pattern, text):
        is_known = match.end() <= reached[bisect_right(starts, match.start())]
        if not is_known and _is_random(scan, match):
            spans.append(("random", *match.span()))
    return sorted(spans, key=_in_order)


def _scan(scan: SecretScan, texts: pa.Array) -> list[list[Span]]:
    """The spans of each text. One fast pass sets aside the texts in which no pattern occurs."""
    patterns = [
        _ASSIGNMENT.pattern,
        _ACCESS_KEY.pattern,
        _HEX.pattern,
        scan.candidate_pattern,
    ]
    suspects = pc.if_else(
        pc.match_substring_regex(texts, "|".join(patterns)), texts, ""
    )
    return [_spans(scan, text) if text else [] for text in suspects.to_pylist()]


def _redact(scan: SecretScan, replacement: str, texts: pa.Array) -> pa.Array:
    found, redacted = _scan(scan, texts), []
    for text, spans in zip(texts.to_pylist(), found):
        parts, reached = [], 0
        for _, start, end in spans:
            if start >= reached:
                parts += [text[reached:start], replacement]
            reached = max(reached, end)
        redacted.append("".join([*parts, text[reached:]]))
    return as_structs(text=pa.array(redacted), secrets=pa.array(found, pa.list_(_SPAN)))


def find_secrets(docs: DataFrame, scan: SecretScan) -> DataFrame:
    """Add ``secrets``: each one's ``kind``, ``start`` and ``end``, by start and then by kind.

    Places count code points from 0, and the end is exclusive. The kinds are, in their order:

    - ``assign``: a value of eight or more characters given to a name such as ``password``,
      together with that name;
    - ``access``: a cloud access key id;
    - ``hex``: 32 or more hex digits in lower case;
    - ``random``: a string that fails the token-efficiency test and lies in none of the above.

    Spans of different kinds may overlap. A null or empty text has none. Each row is judged on its
    own.
    """
    spans = per_text(
        docs, lambda texts: pa.array(_scan(scan, texts), pa.list_(_SPAN)), _SPANS
    )
    return docs.withColumn("secrets", spans)


def redact_secrets(
    docs: DataFrame, scan: SecretScan, replacement: str = "[SECRET]"
) -> DataFrame:
    """As ``find_secrets``, and replace them in ``text``. A null text becomes an empty one."""
    returns = f"text string, secrets {_SPANS}"
    redacted = per_text(docs, partial(_redact, scan, replacement), returns)
    return with_fields(docs, redacted, "text", "secrets")


def describe_spans(spans: Column) -> Column:
    """The spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ","
    )
