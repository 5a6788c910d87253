"""Safe column names for features built from category values.

Category values become parts of column names, and values may hold spaces,
dots, accents or differ only by case (which Spark ignores when resolving
names). These helpers give every name a clean, case-insensitively unique form.
Names are metadata, so this runs on the driver over the column list only.
"""

from __future__ import annotations

import re

_WORDS = re.compile(r"[0-9A-Za-z]+")


def clean_name(name: str) -> str:
    """The runs of ASCII letters and digits in ``name``, joined by ``_``."""
    return "_".join(_WORDS.findall(str(name)))


def unique_clean_names(names: list[str]) -> list[str]:
    """Clean every name and make the results unique ignoring case.

    Names are taken in the given order; a clean form equal (ignoring case) to
    one already given gets the suffix ``_k`` with the smallest ``k >= 1`` that
    makes it unique.
    """
    taken: set[str] = set()
    out = []
    for name in names:
        base = clean_name(name)
        candidate = base
        k = 0
        while candidate.lower() in taken:
            k += 1
            candidate = f"{base}_{k}"
        taken.add(candidate.lower())
        out.append(candidate)
    return out
