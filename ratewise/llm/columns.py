"""Names for the input columns that an operator hands on beside its own."""

from __future__ import annotations

from collections.abc import Sequence


def kept_names(keep: Sequence[str], added: Sequence[str]) -> list[str]:
    """The kept columns' names; one that the operator itself adds gets ``_input`` appended."""
    taken, names = set(added), []
    for name in keep:
        while name in taken:
            name += "_input"
        taken.add(name)
        names.append(name)
    return names
