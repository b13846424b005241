"""Storage-safe column names."""

from __future__ import annotations

import re

# Characters that table writers reject in column names: space, comma, semicolon,
# braces, parentheses, equals sign, tab and newline. Each maximal run becomes "_".
_UNSAFE_RUN = re.compile(r"[ ,;{}()=\t\n]+")


def clean_name(name: str) -> str:
    """Replace each run of unsafe characters by one underscore and trim edge underscores.

    Accents, dots, hyphens and case are kept.
    """
    return _UNSAFE_RUN.sub("_", name).strip("_")


def clean_names(names: list[str]) -> list[str]:
    """Clean every name, refusing sets where a name vanishes or two names collide."""
    cleaned = [clean_name(n) for n in names]
    for original, new in zip(names, cleaned):
        if new == "":
            raise ValueError(f"column name {original!r} is empty once cleaned")
    seen: dict[str, str] = {}
    for original, new in zip(names, cleaned):
        if new in seen:
            raise ValueError(
                f"columns {seen[new]!r} and {original!r} both clean to {new!r}"
            )
        seen[new] = original
    return cleaned
