"""Pure-Python reference implementation of package version ordering, compared segment by segment."""

import re
import string
from functools import cmp_to_key
from itertools import zip_longest


def _pieces(version):
    epoch, rest = version.split(":", 1) if ":" in version else ("", version)
    upstream, revision = rest.rsplit("-", 1) if "-" in rest else (rest, "")
    return epoch, upstream, revision


def _char_sort_key(char):
    if char is None:
        return 1, ""
    return (0 if char == "~" else 2 if char in string.ascii_letters else 3), char


def _comparisons(first, second):
    for components in zip(_pieces(first), _pieces(second)):
        segments = [
            re.findall("([^0-9]*)([0-9]*)", component) for component in components
        ]
        for (text_a, digits_a), (text_b, digits_b) in zip_longest(
            *segments, fillvalue=("", "")
        ):
            yield from (
                (_char_sort_key(a), _char_sort_key(b))
                for a, b in zip_longest(text_a, text_b)
            )
            yield int(digits_a or 0), int(digits_b or 0)
    yield first, second


@cmp_to_key
def version_order(first, second):
    return next(
        (-1 if a < b else 1 for a, b in _comparisons(first, second) if a != b), 0
    )
