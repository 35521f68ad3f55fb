"""The token automaton against merging one pair after the other. Vocabularies and words are made up."""

import random

import pytest
from tokenizers import Tokenizer

from epiframe.llm import byte_pairs


def _merged(word, merges):
    """Apply each merge to the whole word, first merge first."""
    ids = list(word)
    for left, right, token in merges:
        k, found = 0, []
        while k < len(ids):
            pair = ids[k : k + 2] == [left, right]
            found.append(token if pair else ids[k])
            k += 1 + pair
        ids = found
    return tuple(ids)


def test_random_merges_equal_merging_one_by_one():
    pick = random.Random(7)
    for _ in range(600):
        labels, merges = {k: bytes([97 + k]) for k in range(3)}, []
        ids = {label: k for k, label in labels.items()}
        for _ in range(pick.randrange(14)):
            left, right = pick.choice(list(labels)), pick.choice(list(labels))
            token = ids.setdefault(labels[left] + labels[right], len(labels))
            labels[token] = labels[left] + labels[right]
            if (left, right, token) not in merges:
                merges.append((left, right, token))
        automaton = byte_pairs.TokenAutomaton(labels, merges)
        for _ in range(15):
            word = [pick.randrange(3) for _ in range(pick.randrange(12))]
            path = automaton.encode(bytes(97 + k for k in word))
            assert path == _merged(word, merges)
            assert automaton.decode(path) == bytes(97 + k for k in word)
            assert all(automaton.leads_on(a, b) for a, b in zip(path, path[1:]))


def test_random_strings_equal_the_library():
    pick, library = random.Random(8), Tokenizer.from_file(byte_pairs.default_vocabulary())
    code = byte_pairs.coder(byte_pairs.default_vocabulary())
    for letters in ("aeinrstlo ", "aA0 .,-_=\n\t", "éüßñçøж日本語한국👍 ", "ab"):
        for _ in range(500):
            text = "".join(pick.choice(letters) for _ in range(pick.randrange(80)))
            assert code.encode(text) == library.encode(text, add_special_tokens=False).ids
            assert code.decode(code.encode(text)) == text


def test_a_byte_outside_the_vocabulary_is_an_error():
    with pytest.raises(ValueError, match="cannot spell"):
        byte_pairs.TokenAutomaton({0: b"a"}, []).encode(b"ab")
