"""Short texts share fingerprint hashes with their edited forms."""

from __future__ import annotations

import numpy as np

from orderlens.llm import winnowing


def test_half_of_a_short_text_is_found_again():
    rng = np.random.default_rng(5)
    for size in range(30, 160, 2):
        text = rng.integers(97, 123, size).astype(np.uint8)
        edited = np.concatenate([text[: size // 2], rng.integers(65, 91, size // 2).astype(np.uint8)])
        assert winnowing.likeness(winnowing.choose(text)[1], winnowing.choose(edited)[1]) > 0
