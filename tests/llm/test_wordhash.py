import pyarrow as pa

from lakeledger.llm.wordhash import BLOCK, hash_words


def test_a_very_long_word_is_one_word():
    long = "abcdefg" * (BLOCK // 2)
    words = hash_words(pa.array([f"one {long} two", long.upper(), f"{long}x", "two", long[:BLOCK]]))
    assert words.bounds.tolist() == [0, 3, 4, 5, 6, 7]
    assert words.hashes[1] == words.hashes[3] and words.hashes[2] == words.hashes[5]
    assert len(set(words.hashes.tolist())) == 5
    assert (words.ends - words.starts).tolist() == [3, len(long), 3, len(long), len(long) + 1, 3, BLOCK]
