"""Small corpora made up for the tests, and plain ways to compute results."""

from __future__ import annotations

import random
import re

UPPER_TO_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
WORDS = ["the", "of", "And", "river", "stone", "Élan", "straße", "two", "7", "x-ray", "don't", "end.", "naïve", "中文"]
#: Names that operators use inside; extra input columns may have them too.
SCHEMA = ("doc_id long, text string, source string, id long, n long, word string, key string, "
          "size long, digest string, row_key long, part string, label int")


def documents(seed: int = 3, n: int = 60) -> list[tuple]:
    """Rows with copies, near copies, shared passages, nulls, blanks, a long
    text, a repeated row and two rows without an id."""
    draw = random.Random(seed)
    text = lambda k: " ".join(draw.choice(WORDS) + draw.choice(["", "", "", str(draw.randint(0, 60))]) for _ in range(k))
    passage = text(40)
    texts: list[str | None] = [None, "", " \t\n", "one", "Two words", text(3000), passage]
    while len(texts) < n:
        kind = draw.random()
        old = draw.choice([t for t in texts if t and len(t) < 5000])
        if kind < 0.2:
            texts.append(old)
        elif kind < 0.3:
            texts.append(old.replace(" ", "\n", 1) + " ")
        elif kind < 0.5:
            parts = old.split(" ")
            parts[draw.randrange(len(parts))] = "changed"
            texts.append(" ".join(parts))
        elif kind < 0.6:
            texts.append(f"{text(20)} {passage}\n{text(5)}")
        elif kind < 0.65:
            texts.append("again and " * 40)
        else:
            texts.append(text(draw.randint(5, 120)))
    rows = [(i * 3 + 1, t, draw.choice(["a", "b", "c", None]), i, i, "w", "k", i, "d", i, "p", i)
            for i, t in enumerate(texts)]
    rows.append(rows[10])
    rows += [(None, *rows[12][1:]), (None, text(30), *rows[12][2:])]
    return rows


def words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(UPPER_TO_LOWER))
