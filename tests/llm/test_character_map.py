"""Test character maps against the SentencePiece normalizer."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer

from loadcast.llm.character_map import CharacterMap, read_rules
from loadcast.llm.piece_model import PieceModel
from tests.llm.texts import NORMALIZATION_CHARS

# Serialized normalizer spec that disables the dummy prefix, whitespace collapsing and whitespace escaping.
PRESERVE_WHITESPACE_SPEC = bytes.fromhex("1a06 1800 2000 2800")


@pytest.fixture(scope="module", params=["nfkc", "nmt_nfkc_cf"])
def content(request) -> bytes:
    return SentencePieceNormalizer(rule_name=request.param).serialized_model_proto()


@pytest.fixture(scope="module")
def original(content) -> SentencePieceNormalizer:
    return SentencePieceNormalizer(model_proto=content + PRESERVE_WHITESPACE_SPEC)


@pytest.fixture(scope="module")
def rebuilt(content) -> CharacterMap:
    return PieceModel.parse(content).mapping()


def test_parses_and_applies_all_rules(content, original, rebuilt):
    rules = dict(read_rules(PieceModel.parse(content).character_map))
    assert rules == dict(original.decompile())
    assert rebuilt("".join(rules)) == original.normalize("".join(rules))


@settings(deadline=None, max_examples=500)
@given(
    text=st.lists(st.sampled_from(NORMALIZATION_CHARS) | st.text(max_size=2)).map(
        "".join
    )
)
def test_normalization_matches_sentencepiece(original, rebuilt, text):
    assert rebuilt(text) == original.normalize(text)


def test_preserves_combining_mark_after_ligature(rebuilt):
    assert rebuilt("\ufb01\u0301 \u1112\u1161") == "fi\u0301 \ud558"


def test_protected_string_takes_precedence_over_longer_rule(content):
    character_map = CharacterMap(
        PieceModel.parse(content).character_map, ["<\u2460>", "e"]
    )
    assert character_map("\u2460 <\u2460> e\u0301 a\u0301") == "1 <\u2460> e\u0301 \xe1"
