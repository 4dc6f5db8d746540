"""Unicode script tables and segmentation of text into single-script words."""

import sys
import unicodedata
from dataclasses import dataclass

import numpy as np

from barsignals.llm.arrays import is_run_start, lengths_to_offsets

# Inclusive code point ranges of each script's Unicode blocks. Kana are grouped with Han because
# Japanese mixes the two within words. Letters outside all ranges map to OTHER_SCRIPT.
SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x036F), (0x1E00, 0x1EFF), (0x2C60, 0x2C7F), (0xA720, 0xA7FF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Han": [(0x3005, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
NO_LETTER, OTHER_SCRIPT = 0, 1
SCRIPT_COUNT = len(SCRIPT_RANGES) + 2

# Cased letters and the combining marks of all scripts lie below this code point.
_SUPPLEMENTARY_IDEOGRAPHS = 0x20000


def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build script and lowercase lookup tables by code point. Non-word characters map to 0."""
    lowercase = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    is_word_char = np.char.isalpha(lowercase.view("U1"))
    characters = list(map(chr, range(_SUPPLEMENTARY_IDEOGRAPHS)))
    is_word_char[: len(characters)] |= [
        unicodedata.category(char)[0] == "M" for char in characters
    ]
    lowercase[: len(characters)] = [ord(char.lower()[0]) for char in characters]
    script_ids = np.full(len(lowercase), OTHER_SCRIPT, np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), OTHER_SCRIPT + 1):
        for first, last in ranges:
            script_ids[first : last + 1] = script_id
    return script_ids * is_word_char, lowercase * is_word_char


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts. A word is a maximal run of letters and marks in one script."""

    characters: np.ndarray  # all texts, lowercased, with 0 around and between words
    text: np.ndarray  # per word: the index of its text
    start: np.ndarray  # per word: its offset in that text, in code points
    length: np.ndarray
    script: np.ndarray

    @classmethod
    def of(
        cls, texts: list[str], script_table: np.ndarray, lowercase_table: np.ndarray
    ) -> "Words":
        code_points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        script_ids = script_table.take(code_points)
        boundaries = np.flatnonzero(is_run_start(script_ids))
        is_word = script_ids[boundaries[:-1]] != NO_LETTER
        starts = boundaries[:-1][is_word]
        lengths = np.diff(boundaries)[is_word]
        text_starts = 1 + lengths_to_offsets(
            np.array([len(text) + 1 for text in texts])
        )
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, text_starts))
        )
        return cls(
            lowercase_table.take(code_points),
            text_idx,
            starts - text_starts[text_idx],
            lengths,
            script_ids[starts],
        )
