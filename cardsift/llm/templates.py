"""Normalize texts into templates: lowercase words, no punctuation, and typed slots for numbers, units and names."""

import unicodedata
from functools import cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from cardsift.llm.arrays import mix64, counts_to_offsets
from cardsift.llm.words import hash_spans

LITERAL, NUMBER, UNIT, NAME = range(4)

# English number words.
_NUMBER_WORDS = """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen"""
# Units of length, mass, volume, time, money, temperature and speed. Currency signs, % and ° are units too.
_UNIT_WORDS = """mm cm m km millimeters centimeters meter meters metre metres kilometer kilometers kilometres inch
    inches ft foot feet yard yards mile miles mg g kg gram grams kilogram kilograms ton tons oz ounce ounces lb lbs
    pound pounds ml l liter liters litre litres cup cups pint pints gallon gallons seconds minute minutes hour hours
    day days week weeks month months year years cent cents dollar dollars euro euros yen percent degree degrees
    celsius fahrenheit mph kph"""
# Words that are often capitalised at the start of a sentence and must not be classified as names.
_SENTENCE_STARTERS = """a after all an and are as at before but by calculate can compute did do does each every find for
    from given he her his how if in is it its of on or she so suppose that the their then there these they this to
    was we what when where which while who why with you"""

_BLANK, _LOWER, _UPPER, _DIGIT, _IDEOGRAPH, _UNIT_SIGN = range(6)
_FIRST_IDEOGRAPH = 0x2E80
# Only tag and private-use characters are assigned above this code point.
_ASSIGNED_POINTS = 0x34000


class Tokens(NamedTuple):
    """The hash of each lowercased token, and its kind. Text ``t`` starts at token ``offsets[t]``."""

    values: np.ndarray
    kinds: np.ndarray
    offsets: np.ndarray

    def template(self) -> np.ndarray:
        template = self.values.copy()
        slots = np.flatnonzero(self.kinds != LITERAL)
        template[slots] = mix64(self.kinds[slots].astype(np.uint64))
        return template


def tokenize(texts: pa.Array) -> Tokens:
    """Split texts into tokens: runs of letters, numbers such as 1,200.5, ideographs and unit signs.

    A token starting with an uppercase letter followed by a lowercase one is classified as a name, unless it is a
    number word, a unit or a common sentence starter.
    """
    # Normalize sharp s and final sigma, which do not round-trip through uppercase.
    normalized = [
        text.replace("ß", "ss").replace("ς", "σ")
        for text in texts.fill_null("").to_pylist()
    ]
    hashes, kinds, offsets = _split(normalized)
    lookup_hashes, lookup_kinds = _build_word_kind_lookup()
    lookup_indices = lookup_hashes.get_indexer(hashes)
    matched = np.flatnonzero(lookup_indices >= 0)
    kinds[matched] = lookup_kinds[lookup_indices[matched]]
    return Tokens(hashes, kinds, offsets)


def _split(texts: list[str]) -> Tokens:
    class_table, lowercase_table = _character_tables()
    code_points = np.frombuffer(
        " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    char_classes = class_table.take(code_points, mode="clip")
    digits = np.flatnonzero(char_classes == _DIGIT)
    between_digits = digits[:-1][np.diff(digits) == 2] + 1
    char_classes[between_digits[np.isin(code_points[between_digits], list(b".,"))]] = (
        _DIGIT
    )

    caseless_classes = char_classes - (char_classes == _UPPER)
    bounds = (
        np.flatnonzero(
            (caseless_classes[1:] != caseless_classes[:-1])
            | (caseless_classes[1:] >= _IDEOGRAPH)
        )
        + 1
    )
    token_indices = np.flatnonzero(caseless_classes[bounds] != _BLANK)
    starts = bounds[token_indices]
    ends = bounds[token_indices + 1]
    first_class = char_classes[starts]
    kind_masks = (
        first_class == _DIGIT,
        first_class == _UNIT_SIGN,
        (first_class == _UPPER) & (char_classes[starts + 1] == _LOWER),
    )
    return Tokens(
        hash_spans(
            lowercase_table.take(code_points, mode="clip").view(np.uint8),
            2 * starts,
            2 * (ends - starts),
        ),
        np.select(kind_masks, np.array([NUMBER, UNIT, NAME], np.int8), LITERAL),
        np.searchsorted(starts, counts_to_offsets([len(text) + 1 for text in texts])),
    )


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables mapping each code point to its character class and the low 16 bits of its lowercase form."""
    characters = "".join(map(chr, range(_ASSIGNED_POINTS)))
    categories = np.array(list(map(unicodedata.category, characters)))
    class_table = np.full(_ASSIGNED_POINTS, _BLANK, np.uint8)
    class_table[np.isin(categories, ["Ll", "Lm", "Lo", "Mn", "Mc"])] = _LOWER
    class_table[np.isin(categories, ["Lu", "Lt"])] = _UPPER
    class_table[np.isin(categories, ["Nd", "No"])] = _DIGIT
    class_table[_FIRST_IDEOGRAPH:][categories[_FIRST_IDEOGRAPH:] == "Lo"] = _IDEOGRAPH
    class_table[categories == "Sc"] = class_table[[ord("%"), ord("°")]] = _UNIT_SIGN
    lowercase_table = np.arange(_ASSIGNED_POINTS)
    uppercase_points = np.flatnonzero(class_table == _UPPER)
    lowercase_table[uppercase_points] = [
        ord(characters[code_point].lower()[0]) for code_point in uppercase_points
    ]
    return class_table, lowercase_table.astype(np.uint16)


@cache
def _build_word_kind_lookup() -> tuple[pd.Index, np.ndarray]:
    hashes, _, offsets = _split([_NUMBER_WORDS, _UNIT_WORDS, _SENTENCE_STARTERS])
    return pd.Index(hashes), np.repeat([NUMBER, UNIT, LITERAL], np.diff(offsets))
