"""Secrets in texts and code: known forms, and strings that their surroundings cannot explain.

Known forms are assignments to credential names, access keys and long
hexadecimal strings.  Further candidates are long strings next to a word like
"auth" or "private".  Each is compressed with zstandard, primed with the
text around it and with a dictionary of common identifiers: a name that is
built from known parts adds few bytes, a random key adds nearly all it has.
Rows are scanned where they are; nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(?i:(?:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
#: Kinds of known forms in the order of their names' rank.
KINDS = ["assign", "access", "hex"]

#: Words near which an unexplained string is sensitive, and how many characters before it they may stand.
SENSITIVE = re.compile(r"auth|bearer|credential|private|passphrase|signature|secret|token|passw|_key|apikey", re.IGNORECASE | re.ASCII)
BEFORE = 40
#: Strings long enough to be a key: with a digit and a letter, and no dots or dashes that make a path or a name.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=])(?=[A-Za-z+/_=]*[0-9])(?=[0-9+/_=]*[A-Za-z])[A-Za-z0-9+/_=]{20,}")
#: Further parts of a string, joined by dots or dashes as in a signed web token.
PARTS = re.compile(r"(?:[.-]+[A-Za-z0-9+/_=]+)*")
PART_LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=.-")
#: Places where letters and digits meet; a name with a number at its end has one.
MIXED = re.compile(r"(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]")
#: Characters around a candidate that prime the compressor.
CONTEXT = 2_000
#: Least share of its own compressed size that a random string adds to its surroundings; names made of known parts add about 0.6.
NOVELTY = 0.75
#: Least bytes that a key adds: those of the shortest candidate. Patterns like Z1Z1Z1 have fewer, however long they are.
KEY_BYTES = 15

#: Parts of common identifiers and literals in source code.
IDENTIFIERS = (
    "public private protected static final const function return import export default class interface "
    "string integer boolean double float object array list map set get put post delete update create "
    "request response session context config settings service client server handler manager factory "
    "controller repository provider listener callback authorization authentication certificate signature "
    "username password passphrase secret token bearer credential access refresh private_key public_key "
    "api_key client_id client_secret timestamp version encoding content type length application json "
    "user_name first_name last_name file_name of_the_ for_the_ to_the_ in_the_ is_not_ with_ from_ _client_ _user_ _by_id "
    "0123456789 abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ example test localhost http https www com org"
)

Span = tuple[int, str, int]


def known_spans(text: str) -> list[Span]:
    """(start, kind, end) of the known forms, leftmost and not overlapping within a kind."""
    found = [(m.start(), "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), "access", m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), "hex", m.end()) for m in HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def added_bytes(candidate: str, primer: str = "") -> int:
    """Bytes that the candidate adds to a compressed stream primed with a text."""
    known = zstandard.ZstdCompressionDict(primer.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT) if primer else None
    packer = zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)
    return len(packer.compress(candidate.encode())) - len(packer.compress(b""))


def is_novel(candidate: str, around: str) -> bool:
    """Whether identifiers and the surroundings hardly shorten the candidate beyond what its own alphabet does."""
    added = added_bytes(candidate, f"{IDENTIFIERS} {around}")
    return added >= KEY_BYTES and added >= NOVELTY * added_bytes(candidate)


def surroundings(text: str, start: int, end: int) -> str:
    """Text around a candidate without its copies, which would explain a random key as well as a name.

    A value is also blanked where it stands without the name or path before it.
    """
    candidate = text[start:end]
    values = [v for v in (candidate.rstrip("=").rpartition(sign)[2] for sign in "=/") if len(MIXED.findall(v)) >= 2]
    wide = CONTEXT + len(candidate)  # a copy cut by the outer edge lies beyond the context
    before, after = text[max(0, start - wide) : start], text[end : end + wide]
    for copy in [candidate, *values]:
        before, after = before.replace(copy, " " * len(copy)), after.replace(copy, " " * len(copy))
    return before[-CONTEXT:] + " " + after[:CONTEXT]


def sensitive_candidates(text: str) -> Iterator[tuple[int, int, int]]:
    """Start and end of every candidate near a sensitive word or joined to one that is, and the end of its last part."""
    hints = SENSITIVE.finditer(text)
    hint, reach = next(hints, None), -1
    for m in CANDIDATE.finditer(text, hint.start()) if hint else ():
        while hint and hint.start() <= m.start():
            reach, hint = max(reach, hint.end() + BEFORE), next(hints, None)
        if m.start() <= reach:
            last = PARTS.match(text, m.end()).end()
            reach = max(reach, last)
            yield m.start(), m.end(), last
        elif not hint:
            return


def first_part(text: str, start: int) -> int:
    """Where the parts begin that dots or dashes join to the string at start."""
    first = start
    while first and text[first - 1] in PART_LETTERS:
        first -= 1
    while text[first] in ".-":
        first += 1
    return first


def novel_spans(text: str, known: list[Span]) -> list[Span]:
    """(start, "novel", end) of incompressible strings in a sensitive context outside the known spans, with all parts joined to them."""
    found: list[Span] = []
    for start, end, last in sensitive_candidates(text):
        if found and start < found[-1][2]:
            continue
        if len(MIXED.findall(text[start:end])) < 2 or any(s < end and start < e for s, _, e in known):
            continue
        if is_novel(text[start:end], surroundings(text, start, end)):
            found.append((first_part(text, start), "novel", last))
    return found


def joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, kind, end in spans)


def all_spans(text: str) -> tuple[list[Span], list[Span]]:
    """Known spans, and these with the novel ones, in order."""
    known = known_spans(text)
    return known, sorted(known + novel_spans(text, known), key=lambda s: (s[0], [*KINDS, "novel"].index(s[1])))


def scan_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """docs with n_assign, n_access, n_hex, base_spans and spans.

    Spans are kind:start:end in code points, end exclusive, ordered by start
    and joined by commas; base_spans has the known forms alone, spans also
    the novel strings.  A null or empty text has none.  Repeated rows are
    scanned alike, an empty table gives an empty table, and input columns
    named like a result are replaced.
    """

    @F.pandas_udf("n_assign long, n_access long, n_hex long, base_spans string, spans string")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                known, every = all_spans(text)
                counts = [sum(kind == k for _, k, _ in known) for kind in KINDS]
                rows.append((*counts, joined(known), joined(every)))
            yield pd.DataFrame(rows, columns=["n_assign", "n_access", "n_hex", "base_spans", "spans"])

    found = F.col("_secrets")
    names = ["n_assign", "n_access", "n_hex", "base_spans", "spans"]
    scanned = docs.withColumn("_secrets", scan(F.coalesce(F.col(text_col).cast("string"), F.lit(""))))
    return scanned.withColumns({n: found[n] for n in names}).drop("_secrets")


def without_secrets(docs: DataFrame, text_col: str = "text", mask: str = "*") -> DataFrame:
    """docs with every character of a found span replaced by the mask; all columns, rows and lengths stay."""

    @F.pandas_udf("string")
    def masked(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for text in texts:
                for start, _, end in all_spans(text or "")[1]:
                    text = text[:start] + mask * (end - start) + text[end:]
                out.append(text)
            yield pd.Series(out, dtype=object)

    return docs.withColumn(text_col, masked(F.col(text_col).cast("string")))
