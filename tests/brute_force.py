"""Pure-Python reference implementations of text normalization and string similarity metrics."""

import re

from chartfold.functions.text import ACCENTED_CHARS, UNACCENTED_CHARS


def fold_text(text):
    collapsed = re.sub(r"\s+", " ", (text or "").strip(" "), flags=re.ASCII)
    return (
        collapsed.upper().translate(str.maketrans(ACCENTED_CHARS, UNACCENTED_CHARS))
        or None
    )


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, start=1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j] + (char_a != char_b), prev_row[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def trigram_similarity(a, b):
    trigrams_a, trigrams_b = (
        {text[i : i + 3] for i in range(len(text) - 2)} for text in (a, b)
    )
    return len(trigrams_a & trigrams_b) / len(trigrams_a | trigrams_b)
