"""Finding and masking secrets in texts.

Three patterns find secrets of known shape: assignments (``password=...``), cloud access keys and
long hexadecimal strings. A fourth test finds random strings of any other shape by token efficiency:
a byte-pair vocabulary needs many tokens for text it has never seen together, so a string with few
characters per token is random. Known digests and identifiers look random too and are left out.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from touchline.llm.batches import text_function

#: Kinds in the order in which spans that start together are listed.
KINDS = ("assign", "access", "hex", "random")

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")

#: Strings that the token-efficiency test looks at.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")

#: Random-looking strings that are no secrets: UUIDs, labelled or subresource digests, time stamps.
IDENTIFIER = re.compile(
    r"[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}$|(md5|sha-?(1|224|256|384|512))[-_=]|(19|20)\d\d-?[01]\d-?[0-3]\d[T_-]?[\d-]*Z?$", re.IGNORECASE)
DIGEST_LABEL = re.compile(r"(md5|sha-?(1|224|256|384|512)|digest|checksum|commit|etag)[\"']?\s*[:=]?\s*[\"']?$", re.IGNORECASE)

#: Split rule of the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Random strings of letters and digits have about 1.6 characters per token, words 3 and more.
CHARS_PER_TOKEN = 2.2


@lru_cache(maxsize=2)
def _encoding(ranks_file: str):
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def find_secrets(text: str | None, ranks_file: str, chars_per_token: float = CHARS_PER_TOKEN) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every secret in a whole text, by start, then kind as in ``KINDS``.

    Matches of one kind never overlap; those of different kinds may, but a random string is listed
    only where no other kind has found it. Null and empty texts have none.
    """
    if not text:
        return []
    found = [(m.start(), m.end(), "assign") for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= 6]
    found += [(m.start(), m.end(), "access") for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    known, place = sorted(found), 0
    covered = list(accumulate((end for _, end, _ in known), max))  # how far the spans up to each one reach
    for m in CANDIDATE.finditer(text):
        while place < len(known) and covered[place] <= m.start():
            place += 1
        if (not (place < len(known) and known[place][0] < m.end())
                and not IDENTIFIER.match(m[0]) and not DIGEST_LABEL.search(text, max(0, m.start() - 24), m.start())
                and len(m[0]) < chars_per_token * len(_encoding(ranks_file).encode_ordinary(m[0]))):
            found.append((m.start(), m.end(), "random"))
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2])))


def secrets_in(text: Column | str, ranks_file: str) -> Column:
    """Every secret of a text column as ``array<string>`` of ``kind:start:end`` (code points, end exclusive)."""

    def find(texts: list[str | None]) -> list[list[str]]:
        return [[f"{kind}:{start}:{end}" for start, end, kind in find_secrets(text, ranks_file)] for text in texts]

    return text_function(find, "array<string>", pa.list_(pa.string()))(text)


def mask_secrets(text: Column | str, ranks_file: str, mask: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mask``; overlapping ones get one mask, null stays null."""

    def masked(text: str | None) -> str | None:
        parts, last = [], 0
        for start, end, _ in find_secrets(text, ranks_file):
            if start >= last:
                parts += [text[last:start], mask]
            last = max(last, end)
        return "".join([*parts, text[last:]]) if parts else text

    return text_function(lambda texts: [masked(text) for text in texts], "string", pa.string())(text)
