"""Results by text that a worker keeps for its next rows, in bounded memory."""

from __future__ import annotations

import gc
from collections.abc import Iterator
from contextlib import contextmanager


class Memo(dict):
    """Results of ``make`` by text, made when first asked for; long texts are not kept.

    Holds ``most`` results, and the ``most`` before them. What is asked for again
    moves up from those, so that frequent texts stay.
    """

    LONGEST = 64

    def __init__(self, most: int) -> None:
        super().__init__()
        self.most, self.earlier = most, {}

    def make(self, text: str) -> object:
        raise NotImplementedError

    def new(self, texts: set[str]) -> list[str]:
        """Those of the texts that are worth keeping and not kept yet."""
        return [t for t in texts if len(t) <= self.LONGEST and t not in self and t not in self.earlier]

    def keep(self, text: str, made: object) -> object:
        if len(text) <= self.LONGEST:
            if len(self) >= self.most:
                self.earlier = dict(self)
                self.clear()
            self[text] = made
        return made

    def __missing__(self, text: str) -> object:
        made = self.earlier.get(text)
        return self.keep(text, self.make(text) if made is None else made)


@contextmanager
def lasting() -> Iterator[None]:
    """Keep the objects made within out of garbage collection, which would look through them again and again."""
    gc.disable()
    try:
        yield
    finally:
        gc.freeze()
        gc.enable()
