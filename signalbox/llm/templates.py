"""Normalize texts into templates by replacing numbers, names and units with typed slots.

"Ana buys 3 kg of rice" and "Jo Li buys twelve pounds of rice" both become
``<name> buys <number> <unit> of rice``. Case and punctuation are ignored.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from signalbox.llm.text_arrays import (
    DIGIT,
    classify_bytes,
    fold_case,
    hash_spans,
    runs,
    mix64,
    encode_texts,
    hash_words,
)

WORD, NUMBER, NAME, UNIT = range(4)
KIND_MASK = 3


def _hash_vocabulary(text: str) -> np.ndarray:
    return hash_words(pa.array([text])).values


# English number words.
_NUMBER_WORD_HASHES = _hash_vocabulary(
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen "
    "sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety "
    "hundred thousand million billion dozen"
)
# Units of length, speed, mass, volume, time, currency, etc. Only recognized after a number.
_UNIT_HASHES = _hash_vocabulary(
    "mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres centimeters "
    "centimetres inch inches ft foot feet yard yards mile miles mph kph knots "
    "mg g kg gram grams kilo kilos kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons "
    "ml l liter liters litre litres cup cups pint pints gallon gallons "
    "ms s sec second seconds min minute minutes h hr hour hours day days week weeks month months "
    "year years cent cents dollar dollars euro euros yen usd eur gbp "
    "percent degree degrees watt watts volt volts kb mb gb"
)
# Common sentence starters, which are not treated as names when capitalised.
_SENTENCE_STARTER_HASHES = _hash_vocabulary(
    "a after an and at but calculate compute each every find for given he how if in it let on she "
    "solve suppose that the then there they this what when where which while who why"
)
# Separator bytes that merge two tokens of the same kind into one value, as in 1,250.5 and Mary Ann.
_JOINER_TABLE = np.zeros((4, 256), bool)
_JOINER_TABLE[NUMBER, list(b".,:/- ")] = True
_JOINER_TABLE[NAME, list(b" -'")] = True


class Tokens(NamedTuple):
    """Tokens for a batch of texts; those of text ``i`` run from ``bounds[i]`` to ``bounds[i + 1]``.

    ``keys`` holds a word's hash or a slot's kind. ``slots`` is 0 for a word, and otherwise a hash
    of the slot's value, with its kind in the `KIND_MASK` bits.
    """

    keys: np.ndarray
    slots: np.ndarray
    bounds: np.ndarray


def tokenise(texts: pa.Array) -> tuple[Tokens, Tokens]:
    """Return the literal tokens and the template tokens of ``texts``.

    The literal form catches copies with different capitalisation, which changes the detected names.
    """
    data, text_bounds = encode_texts(texts)
    folded = fold_case(data)
    classes = classify_bytes(data)
    starts, ends = runs(classes)
    # ß upper-cases to SS. Both take two bytes, so the replacement preserves offsets.
    normalized = np.frombuffer(folded.tobytes().replace("ß".encode(), b"ss"), np.uint8)
    hashes = hash_spans(normalized, starts, ends)
    bounds = np.searchsorted(starts, text_bounds)

    kinds = np.zeros(len(starts), np.uint8)
    initial_offsets = starts + (data[starts] >= 0xC0)
    capitalised = np.flatnonzero(data[initial_offsets] != folded[initial_offsets])
    kinds[capitalised[~np.isin(hashes[capitalised], _SENTENCE_STARTER_HASHES)]] = NAME
    kinds[(classes[starts] == DIGIT) | np.isin(hashes, _NUMBER_WORD_HASHES)] = NUMBER
    after_number = np.setdiff1d(np.flatnonzero(kinds == NUMBER) + 1, bounds)
    kinds[after_number[np.isin(hashes[after_number], _UNIT_HASHES)]] = UNIT

    merge_indices = np.flatnonzero((kinds[1:] == kinds[:-1]) & (kinds[1:] != WORD))
    gap_starts = ends[merge_indices]
    merge_indices = merge_indices[
        (starts[merge_indices + 1] == gap_starts + 1)
        & _JOINER_TABLE[kinds[merge_indices], data[gap_starts]]
    ]
    group_starts = np.delete(np.arange(len(starts)), merge_indices + 1)
    keys = hashes[group_starts]
    kinds = kinds[group_starts]
    np.add.at(
        keys,
        np.searchsorted(group_starts, merge_indices + 1) - 1,
        mix64(hashes[merge_indices + 1]),
    )
    slots = np.zeros_like(keys)
    slot_indices = np.flatnonzero(kinds)
    slots[slot_indices], keys[slot_indices] = (
        keys[slot_indices] << 2 | kinds[slot_indices],
        kinds[slot_indices],
    )
    literal_tokens = Tokens(hashes, np.zeros_like(hashes), bounds)
    return literal_tokens, Tokens(keys, slots, np.searchsorted(group_starts, bounds))
