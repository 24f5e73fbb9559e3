"""Hashes of substrings: equal where the substrings are, and nowhere else."""

import numpy as np

from marquee.llm.hashing import prefix_sums, spans, word_hashes


def test_equal_hashes_mean_equal_substrings():
    data = np.frombuffer(b"abcabcabdabc" * 30 + b"\0\0\0\0", np.uint8)
    first, last = np.triu_indices(len(data) + 1, 1)
    hashes = spans(prefix_sums(data), first, last)
    texts = [bytes(data[a:b]) for a, b in zip(first, last)]
    assert len(set(zip(texts, hashes.tolist()))) == len(set(texts)) == len(set(hashes.tolist()))


def test_words_that_collide_modulo_a_power_of_two():
    one = [bin(i).count("1") % 2 for i in range(1024)]  # Thue-Morse: its differences cancel out
    data = np.array(one + [1 - x for x in one], np.uint8) + ord("a")
    a, b = word_hashes(data, np.array([0, 1024]), np.array([1024, 2048]))
    assert a != b


def test_symbols_beyond_bytes():
    data = np.array([0x10FFFF, 5] * 3000, np.int64)
    a, b, c = word_hashes(data, np.array([0, 2, 1]), np.array([4000, 4002, 4001]))
    assert a == b != c
