"""Convert texts to templates by replacing quantities and names with typed placeholders (slots).

A quantity is a number with its symbol or unit, so `$20`, `USD 20`, `35 euros` and
`twenty-five zloty` are one slot each. Units need not be in the lexicon: an unknown word after a
number without a symbol is treated as its unit. A name is a run of capitalized words, excluding a
common function word at the start of a sentence.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from wattledger.llm.text_arrays import (
    APART,
    CAPITAL,
    DIGIT,
    SPACED,
    TIED,
    TextReader,
    WordBatch,
    mix_bits,
    counts_to_offsets,
)

# Token types. QUANTITY and NAME are slots.
LITERAL, PRONOUN, QUANTITY, NAME = range(4)
# Word roles assigned by lexicon lookup.
_UNLISTED, _FUNCTION, _PRONOUN, _NUMBER, _UNIT, _CURRENCY = range(6)

# English number words, plus other words that precede a unit.
_NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen many per square cubic
""".split()

# Units of length, mass, volume, time and money with a regular "s" plural.
_REGULAR_UNITS = """
    millimeter centimeter meter kilometer millimetre centimetre metre kilometre yard mile
    milligram gram kilogram ton tonne ounce pound lb
    milliliter liter millilitre litre cup pint quart gallon
    second minute hour day week month year
    cent dollar euro rupee peso degree watt volt joule calorie acre hectare
""".split()

# Other units and abbreviations.
_OTHER_UNITS = """
    inch inches foot feet yen percent mm cm km ft yd mi mg kg oz ml mph kph kwh
""".split()

# Common currency codes, treated as a currency symbol before a number and as a unit elsewhere.
_CURRENCY_CODES = (
    "usd eur gbp jpy cny aud cad chf hkd sgd sek krw nok nzd inr mxn brl rs".split()
)

# English words that are never treated as a unit, or as a name at the start of a sentence.
_FUNCTION_WORDS = """
    a an the this that these those each every all some any no both there
    i you he she it we they my your his her its our their
    what which who whom whose when where why how
    and but or so if then because since while although after before
    in on at by for from of to with as during into over off out
    plus minus times divided multiplied more less fewer than
    is are was were do does did has have had can could would should
    find calculate compute determine solve suppose assume given let
""".split()

# Gendered English pronouns, which can change when a name does. All map to one template token.
_PRONOUNS = "he she him her his hers himself herself".split()


class TokenizedTexts(NamedTuple):
    """Concatenated token arrays for a batch of texts, in input order."""

    values: np.ndarray  # Hash of each token's words.
    referents: (
        np.ndarray
    )  # Hash of the name or unit, ignoring numbers and plurals; 0 if none.
    types: np.ndarray
    tokens: np.ndarray  # Match key: the literal word, or the slot type.
    offsets: (
        np.ndarray
    )  # Start offset of each text, followed by the end offset of the last.
    is_template: bool


class TemplateExtractor:
    """Converts UTF-8 texts to templates."""

    def __init__(self) -> None:
        self._reader = TextReader()
        units = [
            *_REGULAR_UNITS,
            *(f"{unit}s" for unit in _REGULAR_UNITS),
            *_OTHER_UNITS,
        ]
        lexicon = (
            dict.fromkeys(_FUNCTION_WORDS, _FUNCTION)
            | dict.fromkeys(_PRONOUNS, _PRONOUN)
            | dict.fromkeys(_NUMBER_WORDS, _NUMBER)
            | dict.fromkeys(units, _UNIT)
            | dict.fromkeys(_CURRENCY_CODES, _CURRENCY)
        )
        hashes = self._reader.words([word.encode() for word in lexicon]).hashes
        order = np.argsort(hashes)
        self._hashes = hashes[order]
        self._roles = np.array(list(lexicon.values()))[order]
        # The lexicon is small, so a prefilter on the low 16 hash bits rejects nearly all other words.
        self._endings = np.zeros(1 << 16, bool)
        self._endings[hashes.astype(np.uint16)] = True

    def read(self, texts: Sequence[bytes]) -> tuple[TokenizedTexts, TokenizedTexts]:
        """Tokenize `texts` both verbatim and as templates. The two token sets are disjoint."""
        words = self._reader.words(texts, split_numbers=True)
        offsets = counts_to_offsets(words.counts)
        hashes = words.hashes
        literal_types = np.full(len(hashes), LITERAL, np.uint8)
        verbatim = TokenizedTexts(
            hashes, np.zeros_like(hashes), literal_types, hashes, offsets, False
        )

        words.joints[offsets[offsets < len(hashes)]] = APART
        types, is_continuation, is_number = _classify_words(
            words, self._listed_roles(words)
        )
        continuations = np.flatnonzero(is_continuation)
        slot_indices = continuations - np.arange(len(continuations)) - 1
        stems = words.stems * ~is_number
        values = hashes[~is_continuation]
        referents = stems[~is_continuation]
        types = types[~is_continuation]
        np.add.at(values, slot_indices, mix_bits(hashes[continuations]))
        np.add.at(
            referents,
            slot_indices,
            np.where(
                types[slot_indices] == NAME,
                mix_bits(stems[continuations]),
                stems[continuations],
            ),
        )
        tokens = np.where(types == LITERAL, ~values, types)
        offsets = offsets - continuations.searchsorted(offsets)
        return verbatim, TokenizedTexts(values, referents, types, tokens, offsets, True)

    def _listed_roles(self, words: WordBatch) -> np.ndarray:
        roles = np.full(len(words.hashes), _UNLISTED, np.uint8)
        candidates = np.flatnonzero(self._endings.take(words.hashes.astype(np.uint16)))
        lexicon_indices = np.searchsorted(self._hashes, words.hashes[candidates]) % len(
            self._hashes
        )
        in_lexicon = self._hashes[lexicon_indices] == words.hashes[candidates]
        roles[candidates[in_lexicon]] = self._roles[lexicon_indices[in_lexicon]]
        return roles


def _classify_words(
    words: WordBatch, roles: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word's type, whether it continues the previous slot, and whether it is a number.

    For example, `3 4` is two slots, while `3/4` and `90 km/h` are one each.
    """

    def follows(mask: np.ndarray) -> np.ndarray:
        return np.roll(mask, 1) & is_adjacent

    is_digit = words.kinds == DIGIT
    is_capital = words.kinds == CAPITAL
    is_tied = words.joints == TIED
    is_spaced = words.joints == SPACED
    is_adjacent = is_tied | is_spaced & ~is_digit
    is_number = is_digit | (roles == _NUMBER)
    has_currency_code = (
        is_digit & is_spaced & np.roll((roles == _CURRENCY) & ~follows(is_number), 1)
    )
    is_adjacent |= has_currency_code
    has_symbol = words.signed | _propagate_number_flags(
        has_currency_code, is_digit, follows(is_digit) & is_tied
    )
    is_quantity = is_number | (roles == _UNIT) | (roles == _CURRENCY)
    is_quantity |= follows(is_number & ~has_symbol) & (
        is_capital | (roles == _UNLISTED)
    )
    is_quantity |= follows(is_quantity) & is_tied
    is_name = is_capital & (roles == _UNLISTED)

    types = np.where(roles == _PRONOUN, np.uint8(PRONOUN), np.uint8(LITERAL))
    types[is_name | is_capital & is_spaced] = NAME
    types[is_quantity] = QUANTITY
    return (
        types,
        is_quantity & follows(is_quantity) | is_name & follows(is_name),
        is_number,
    )


def _propagate_number_flags(
    flags: np.ndarray, is_digit: np.ndarray, is_continuation: np.ndarray
) -> np.ndarray:
    """Forward-fill the first digit group's flag across a number such as `1,250.50`."""
    digit_indices = np.flatnonzero(is_digit)
    propagated = np.zeros_like(flags)
    propagated[digit_indices] = flags[
        np.maximum.accumulate(digit_indices * ~is_continuation[digit_indices])
    ]
    return propagated
