"""Detect personal data (PII) by anchor expansion.

A single Aho-Corasick pass finds the anchors: at-signs, digits, URL schemes and keywords such as
"IBAN". A small parser for each kind then expands the anchor to the boundaries of the value and
validates it. No parser backtracks, so runtime is linear in the text length. No shuffle is needed.
"""

import string
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, udf
from pyspark.sql.pandas.types import from_arrow_type

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (
    *BASE_KINDS,
    "masked_email",
    "handle",
    "login",
    "local_phone",
    "iban",
    "account",
    "street",
)

_SPANS_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)

_DIGITS = frozenset(string.digits)
_ALPHANUMERIC = frozenset(string.ascii_letters) | _DIGITS
_UPPER_ALPHANUMERIC = frozenset(string.ascii_uppercase) | _DIGITS
_EMAIL_LOCAL_CHARS = _ALPHANUMERIC | frozenset("._%+-")
_DOMAIN_LABEL_CHARS = _ALPHANUMERIC | frozenset("-")
_HANDLE_CHARS = _ALPHANUMERIC | frozenset("_")
_USER_INFO_CHARS = _EMAIL_LOCAL_CHARS | frozenset(":~!$&*=")
_PHONE_CHARS = _DIGITS | frozenset(" ().-")
_KEYWORD_SEPARATORS = frozenset(" :#.=")

# Anchor strings that signal an identifier, and suffixes that end a street name.
_MASKED_AT_SIGNS = ("[at]", "(at)", " [at] ", " (at) ")
_URL_SCHEMES = (
    "http://",
    "https://",
    "ftp://",
    "ssh://",
    "mysql://",
    "postgresql://",
    "mongodb://",
)
_PHONE_KEYWORDS = ("tel", "phone", "telephone", "mobile", "fax")
_ACCOUNT_KEYWORDS = (
    "account",
    "account no",
    "account number",
    "acct",
    "customer no",
    "ssn",
)
_STREET_SUFFIXES = frozenset(
    "street st road rd avenue ave lane ln drive boulevard blvd way".split()
)

# Each parser takes the text, the anchor's start (`first`) and exclusive end (`after`), and the end
# of the previous match of its kind (`floor`). It returns (start, end, is_valid), or None.
Match = tuple[int, int, bool] | None


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add a ``spans`` column with the (kind, start, end) of the personal data in each ``text``.

    Offsets are in code points and ends are exclusive. Spans are sorted by start, then by their
    order in ``KINDS``. Spans of the same kind never overlap, and a match that fails validation is
    not searched for a shorter one.

    Each row is scanned in full and independently, so duplicate rows and null ids are preserved. A
    null or empty text has no spans. Other columns are preserved, except that an existing ``spans``
    column is replaced.
    """

    @arrow_udf(from_arrow_type(_SPANS_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = build_anchor_automaton()
        for texts in batches:
            yield pa.array(
                [expand_anchors(text.as_py() or "", automaton) for text in texts],
                _SPANS_TYPE,
            )

    return docs.withColumn("spans", scan(col("text").cast("string")))


def redact_personal_data(docs: DataFrame) -> DataFrame:
    """Run :func:`find_personal_data` and replace each span in ``text`` with ``[kind]``.

    Overlapping spans are merged into one placeholder with the first span's kind. A null text stays
    null.
    """
    redact_udf = udf(_redact_spans, "string", useArrow=True)
    return find_personal_data(docs).withColumn("text", redact_udf("text", "spans"))


def build_anchor_automaton() -> ahocorasick.Automaton:
    """Build an automaton that maps each anchor to its length and its parsers, keyed by kind."""
    parsers_by_anchor = [
        (["@"], {"email": _parse_email, "handle": _parse_handle}),
        (string.digits, {"ip": _parse_ip_address, "card": _parse_card}),
        ([f"+{digit}" for digit in string.digits], {"phone": _parse_phone}),
        (_MASKED_AT_SIGNS, {"masked_email": _parse_email}),
        (_URL_SCHEMES, {"login": _parse_login}),
        (_PHONE_KEYWORDS, {"local_phone": _parse_local_phone}),
        (["iban"], {"iban": _parse_iban}),
        (_ACCOUNT_KEYWORDS, {"account": _parse_account}),
        (["address", "lives at"], {"street": _parse_street}),
    ]
    automaton = ahocorasick.Automaton()
    for anchors, parsers in parsers_by_anchor:
        for anchor in anchors:
            for variant in (
                anchor,
                anchor.upper(),
                anchor.title(),
                anchor.capitalize(),
            ):
                automaton.add_word(variant, (len(anchor), parsers))
    automaton.make_automaton()
    return automaton


def expand_anchors(
    text: str, automaton: ahocorasick.Automaton
) -> list[tuple[str, int, int]]:
    """Return the (kind, start, end) spans of personal data in one text."""
    spans, end_by_kind = [], dict.fromkeys(KINDS, 0)
    for last, (length, parsers) in automaton.iter(text):
        first = last + 1 - length
        for kind, parse in parsers.items():
            if first >= end_by_kind[kind] and (
                match := parse(text, first, last + 1, end_by_kind[kind])
            ):
                start, end_by_kind[kind], is_valid = match
                if is_valid:
                    spans.append((kind, start, end_by_kind[kind]))
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _redact_spans(text: str | None, spans: list) -> str | None:
    if text is None:
        return None
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind']}]"]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def _parse_email(text: str, first: int, after: int, floor: int) -> Match:
    start = first
    while start > floor and text[start - 1] in _EMAIL_LOCAL_CHARS:
        start -= 1
    labels, end = _scan_groups(text, after, _DOMAIN_LABEL_CHARS, ".")
    return (start, end, True) if start < first and len(labels) > 1 else None


def _parse_handle(text: str, first: int, after: int, floor: int) -> Match:
    if first and not text[first - 1].isspace():
        return None
    parts, end = _scan_groups(text, after, _HANDLE_CHARS, ".")
    return (
        first,
        end,
        len(parts) == 1 and 3 <= end - after <= 30 and not parts[0].isdigit(),
    )


def _parse_ip_address(text: str, first: int, after: int, floor: int) -> Match:
    parts, end = _scan_groups(text, first, _DIGITS, ".", most=4)
    octets = [part.lstrip("0").zfill(3) for part in parts]
    return (
        first,
        end,
        len(parts) == 4 and all(len(octet) == 3 and octet <= "255" for octet in octets),
    )


def _parse_card(text: str, first: int, after: int, floor: int) -> Match:
    parts, end = _scan_groups(text, first, _DIGITS, " -")
    digits = "".join(parts)
    return first, end, 12 <= len(digits) <= 19 and _passes_luhn(digits)


def _parse_phone(text: str, first: int, after: int, floor: int) -> Match:
    n_digits, end = _scan_phone_digits(text, first + 1)
    return first, end, 9 <= n_digits <= 15


def _parse_login(text: str, first: int, after: int, floor: int) -> Match:
    end = _find_run_end(text, after, _USER_INFO_CHARS)
    return after, end, end > after and text.startswith("@", end)


def _parse_local_phone(text: str, first: int, after: int, floor: int) -> Match:
    if (start := _find_value_start(text, first, after)) is None:
        return None
    n_digits, end = _scan_phone_digits(text, start)
    return start, end, 7 <= n_digits <= 15


def _parse_iban(text: str, first: int, after: int, floor: int) -> Match:
    if (start := _find_value_start(text, first, after)) is None:
        return None
    parts, end = _scan_groups(text, start, _UPPER_ALPHANUMERIC, " ", most=9)
    # Uppercase words may follow the IBAN, so use the checksum to determine where it ends.
    while parts and not _passes_mod_97("".join(parts)):
        end -= len(parts.pop()) + 1
    return (start, end, True) if parts else None


def _parse_account(text: str, first: int, after: int, floor: int) -> Match:
    if (start := _find_value_start(text, first, after)) is None:
        return None
    parts, end = _scan_groups(text, start, _DIGITS, " -")
    return (start, end, 6 <= sum(map(len, parts)) <= 20) if parts else None


def _parse_street(text: str, first: int, after: int, floor: int) -> Match:
    if (start := _find_value_start(text, first, after)) is None:
        return None
    parts, end = _scan_groups(text, start, _ALPHANUMERIC, " ", most=6)
    while parts and parts[-1].lower() not in _STREET_SUFFIXES:
        end -= len(parts.pop()) + 1
    return (start, end, text[start] in _DIGITS) if len(parts) > 2 else None


def _find_value_start(text: str, first: int, after: int) -> int | None:
    """Return the start of the value after a keyword, or None if the keyword is part of a word."""
    start = _find_run_end(text, after, _KEYWORD_SEPARATORS)
    return None if start == after or (first and text[first - 1].isalnum()) else start


def _find_run_end(text: str, pos: int, allowed: frozenset) -> int:
    while pos < len(text) and text[pos] in allowed:
        pos += 1
    return pos


def _scan_groups(
    text: str, pos: int, allowed: frozenset, separators: str, most: int | None = None
) -> tuple[list[str], int]:
    """Return the runs of allowed characters delimited by single separators, and the end offset."""
    parts, end = [], pos
    while len(parts) != most and (stop := _find_run_end(text, pos, allowed)) > pos:
        parts.append(text[pos:stop])
        end, pos = stop, stop + 1
        if stop == len(text) or text[stop] not in separators:
            break
    return parts, end


def _scan_phone_digits(text: str, start: int) -> tuple[int, int]:
    """Return a phone number's digit count and the offset just past its last digit."""
    number = text[start : _find_run_end(text, start, _PHONE_CHARS)].rstrip(" ().-")
    return sum(map(str.isdigit, number)), start + len(number)


def _passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _passes_mod_97(iban: str) -> bool:
    if not (15 <= len(iban) <= 34 and iban[:2].isalpha() and iban[2:4].isdigit()):
        return False
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
        == 1
    )
