"""Text templates: case-folded terms without punctuation, with numbers, units and names as typed slots."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faremill.llm.arrays import lengths_to_offsets, window_hashes
from faremill.llm.pieces import terms, whole

WORD, NUMBER, UNIT, NAME = range(4)
_KIND_BITS = np.uint64(3)

# Spelled-out numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Units of length, mass, volume, time, temperature and currency. Names also match with a plural "s"; symbols do not.
UNIT_NAMES = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    milligram gram kilogram ton tonne ounce pound milliliter millilitre liter litre pint quart gallon
    second minute hour day week month year degree cent dollar euro rupee
""".split()
UNIT_SYMBOLS = """
    mm cm m km inch inches ft foot feet yd mi mph kph mg g kg oz lb lbs ml l gal ms sec min h hr hrs
    percent % $ € £ ¥ ¢ usd eur gbp yen
""".split()
_UNITS = [*UNIT_NAMES, *(f"{name}s" for name in UNIT_NAMES), *UNIT_SYMBOLS]


@dataclass(frozen=True)
class Templates:
    """Encoded terms for a batch of texts. `values` holds case-insensitive hashes with the term kind in the low two bits."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Templates":
        """Hash and classify each term. Any capitalised word that is not a number or unit is treated as a name."""
        spans = terms(texts)
        encoded = spans.strings().dictionary_encode()
        normalised_terms = pc.replace_substring(
            pc.utf8_lower(encoded.dictionary), "ß", "ss"
        )
        vocab_spans = whole(normalised_terms)

        def is_in(word_list: list[str]) -> np.ndarray:
            return pc.is_in(
                normalised_terms, pa.array(word_list, normalised_terms.type)
            ).to_numpy(zero_copy_only=False)

        is_number = (
            vocab_spans.data[vocab_spans.starts] - np.uint8(ord("0")) < 10
        ) | is_in(NUMBER_WORDS)
        is_capitalised = pc.utf8_is_title(encoded.dictionary).to_numpy(
            zero_copy_only=False
        )
        kinds = np.select(
            [is_number, is_in(_UNITS), is_capitalised], [NUMBER, UNIT, NAME], WORD
        ).astype(np.uint64)
        return cls(
            (vocab_spans.hashes() & ~_KIND_BITS | kinds).take(
                encoded.indices.to_numpy()
            ),
            spans.offsets,
        )

    def windows(self, width: int, verbatim: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's hash and start index, replacing slots with placeholders unless `verbatim` is set.

        Verbatim mode finds duplicates with different casing, where names cannot be distinguished from other words.
        """
        if verbatim:
            return window_hashes(self.values | _KIND_BITS, self.offsets, width)
        kinds = classify_terms(self.values)
        return window_hashes(
            np.where(kinds == WORD, self.values, kinds), self.offsets, width
        )

    def slots(
        self, window_starts: np.ndarray, width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the given windows' flattened term values, with non-slot terms zeroed, and per-window offsets."""
        values = self.values[window_starts[:, None] + np.arange(width)].ravel()
        return np.where(
            classify_terms(values) == WORD, np.uint64(0), values
        ), lengths_to_offsets(np.full(len(window_starts), width))

    def locate(self, term_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map flat term indices to text indices and positions within those texts."""
        text_indices = np.searchsorted(self.offsets, term_indices, "right") - 1
        return text_indices, term_indices - self.offsets[text_indices]


def classify_terms(values):
    """Return the kind of each encoded term: WORD, NUMBER, UNIT or NAME."""
    return values & _KIND_BITS
