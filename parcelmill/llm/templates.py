"""Conversion of texts to templates, with typed placeholders for numbers, names and units."""

import re
import string
import unicodedata
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from parcelmill.llm.words import WordCache, Words, prefix_sums, hash_words

# Number words, units, and common words that are not names even when capitalized to start a sentence.
_NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen""".split()
)
_UNITS = frozenset(
    """mm cm m km meter metre centimeter centimetre kilometer kilometre inch inches foot feet ft
    yard mile mg g kg gram kilogram ton tonne ounce oz pound lb ml l liter litre gallon cup
    second minute hour day week month year mph kph km/h cent dollar euro usd eur gbp yen
    percent degree celsius fahrenheit""".split()
)
_COMMON_WORDS = frozenset(
    """a an the this that these those each every all some i you he she it we they his her its their
    there what which who when where why how if then so and but or after before at by for from in of
    on to with is are was were do does did can will find calculate compute solve let given suppose
    """.split()
)
_LISTED_WORDS = sorted(
    _NUMBER_WORDS | _COMMON_WORDS | _UNITS | {f"{unit}s" for unit in _UNITS}
)
# Latin-1 letters, which are unaffected by Unicode normalization.
_CAPITALS = "A-ZÀ-ÖØ-Þ"
_SMALL_LETTERS = "a-zß-öø-ÿ"
_WORD_CORE_PATTERN = re.compile(r"[^\W_](?:.*[^\W_])?", re.DOTALL)
_NUMERAL_PATTERN = re.compile(r"\d[\d.,:/⁄]*(.*)", re.DOTALL)
_ORDINAL_SUFFIXES = ("", "st", "nd", "rd", "th")
_EMPTY_TOKEN_HASH = bytes(16)
_PUNCTUATION = list(string.punctuation.encode())


def canonicalize(word: str) -> tuple[str, str] | None:
    """Return a word's template form and value, or None if it is only punctuation.

    The value is the lowercased word with surrounding punctuation stripped. The form is
    ``<number>``, ``<unit>`` or ``<name>`` for a slot, and otherwise equals the value.
    """
    core_match = _WORD_CORE_PATTERN.search(
        word if word.isascii() else unicodedata.normalize("NFKC", word)
    )
    if not core_match:
        return None
    value = core_match[0].casefold().removesuffix("'s").removesuffix("’s")
    if value in _NUMBER_WORDS or (value[0].isdecimal() and _is_numeral(value)):
        return "<number>", value
    if _is_unit(value):
        return "<unit>", value.removesuffix("s")
    if core_match[0][0].isupper() and value not in _COMMON_WORDS:
        return "<name>", value
    return value, value


class Tokens(NamedTuple):
    """One tokenization of a batch of texts.

    Attributes:
        templated: True if slots are replaced by placeholders, False if all words are literal.
        forms: The hash of each token's form.
        values: The hash of each token's value. Differs from the form only for slots.
        bounds: The token offset of each text's start, followed by the end of the last text.
        word_bounds: The word offset of each token's start, followed by the end of the last token.
    """

    templated: bool
    forms: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    word_bounds: np.ndarray


def tokenize_texts(texts: pa.Array, cache: WordCache) -> tuple[Tokens, Tokens]:
    """Tokenize texts both as templates and as plain words.

    In a template, adjacent slots of the same type separated by a single space are merged, so
    "Mary Ann Lee" matches "Tom" and "two hundred" matches "12".
    """
    words = Words(texts)
    forms, values = canonical_hashes(words.vocabulary, cache)
    is_word = (forms != 0)[words.codes]
    codes = words.codes[is_word]
    bounds = prefix_sums(is_word)[words.bounds]
    forms, values = forms[codes], values[codes]

    slot_pairs = np.flatnonzero((forms[1:] == forms[:-1]) & (forms != values)[1:])
    end = words.ends[is_word][slot_pairs]
    next_start = words.starts[is_word][slot_pairs + 1]
    unpunctuated = ~np.isin(words.data[end - 1], _PUNCTUATION)
    is_token_start = np.ones(len(codes), bool)
    is_token_start[
        slot_pairs[
            unpunctuated & (words.data[end] == ord(" ")) & (next_start == end + 1)
        ]
        + 1
    ] = False
    token_starts = np.flatnonzero(is_token_start)
    template = Tokens(
        True,
        forms[token_starts],
        np.add.reduceat(values, token_starts),
        np.searchsorted(token_starts, bounds),
        np.append(token_starts, len(codes)),
    )
    return template, Tokens(False, values, values, bounds, np.arange(len(codes) + 1))


def canonical_hashes(words: list[bytes], cache: WordCache) -> np.ndarray:
    """Return two rows with the hashes of each word's form and value from :func:`canonicalize`.

    Punctuation hashes to 0. Nearly all distinct words in a corpus contain only letters and are not
    in ``_LISTED_WORDS``. These take a vectorized fast path; the rest are processed individually.
    """
    raw_words = pa.array(words, pa.binary())
    stripped = pc.ascii_trim(raw_words.view(pa.string()), string.punctuation)
    is_alpha = np.array(
        pc.match_substring_regex(stripped, f"^[{_CAPITALS}{_SMALL_LETTERS}]+$"), bool
    )
    stripped = stripped.filter(is_alpha)
    casefolded = pc.replace_substring(pc.utf8_lower(stripped), "ß", "ss")
    values = hash_words(casefolded.cast(pa.binary()).to_numpy(zero_copy_only=False))
    is_name = np.array(pc.match_substring_regex(stripped, f"^[{_CAPITALS}]"), bool)

    hashes = np.empty((2, len(words)), np.uint64)
    hashes[:, is_alpha] = np.where(is_name, hash_words([b"<name>"]), values), values
    needs_fallback = ~is_alpha
    needs_fallback[is_alpha] = np.array(
        pc.is_in(casefolded, pa.array(_LISTED_WORDS)), bool
    )
    fallback_hashes = cache.apply(
        _hash_canonical, raw_words.filter(needs_fallback).to_pylist()
    )
    hashes[:, needs_fallback] = (
        np.frombuffer(b"".join(fallback_hashes), ">u8").reshape(-1, 2).T
    )
    return hashes


def _is_numeral(value: str) -> bool:
    suffix = _NUMERAL_PATTERN.match(value)[1]
    return suffix in _ORDINAL_SUFFIXES or _is_unit(suffix)


def _is_unit(value: str) -> bool:
    return value in _UNITS or value.removesuffix("s") in _UNITS


def _hash_canonical(words: list[bytes]) -> list[bytes]:
    digest = xxhash.xxh3_64_digest
    tokens = (canonicalize(word.decode("utf-8", "replace")) for word in words)
    return [
        digest(t[0].encode()) + digest(t[1].encode()) if t else _EMPTY_TOKEN_HASH
        for t in tokens
    ]
