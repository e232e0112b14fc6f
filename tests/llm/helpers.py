"""Comparisons that take repeated rows and nulls in any order."""

from collections import Counter


def same_rows(frame, expected) -> None:
    got, want = Counter(map(tuple, frame.collect())), Counter(map(tuple, expected))
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def sha256(data: str | bytes) -> str:
    import hashlib

    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()
