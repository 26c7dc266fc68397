"""Align Unicode letter and number classification with tiktoken.

A split pattern's ``\\p{L}`` and ``\\p{N}`` depend on the regex engine's Unicode version. A
character that is a letter here but unassigned in the serving environment would change the word
boundaries, and therefore the token ids. tiktoken is used only for its character tables; it performs
no BPE merges.
"""

from functools import cache

import numpy as np
import regex
import tiktoken

# Placeholders for letters, numbers and neither, chosen from long-established Unicode characters.
_CLASS_PLACEHOLDERS = {r"\p{L}": "ª", r"\p{N}": "²"}
_OTHER_PLACEHOLDER = "§"


@cache
def stand_ins() -> dict[str, str]:
    """Map characters ``regex`` and tiktoken disagree on to a placeholder in tiktoken's class."""
    code_points = np.r_[0x80:0xD800, 0xE000:0x110000].astype("<u4")
    all_chars = code_points.tobytes().decode("utf-32-le")
    excluded, included = {}, {}
    for char_class, placeholder in _CLASS_PLACEHOLDERS.items():
        regex_chars = set("".join(regex.findall(f"{char_class}+", all_chars)))
        tiktoken_chars = _match_class_characters(char_class, all_chars)
        excluded |= dict.fromkeys(regex_chars - tiktoken_chars, _OTHER_PLACEHOLDER)
        included |= dict.fromkeys(tiktoken_chars - regex_chars, placeholder)
    return excluded | included


def _match_class_characters(char_class: str, text: str) -> set[str]:
    """Return the characters tiktoken puts in a class, relying on encoding to drop non-matches."""
    pattern = char_class + "{1,16}"
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        char_class, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return set(encoding.decode(encoding.encode_ordinary(text)))
