import random

import pytest


@pytest.fixture()
def prose():
    """A maker of invented sentences: ``prose(seed, n)`` gives n words."""
    def make(seed, n, vocabulary=4000):
        rng = random.Random(seed)
        return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]
    return make
