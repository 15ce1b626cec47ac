import random
from collections import Counter, defaultdict

from hypothesis import given, settings
from hypothesis import strategies as st

from lineloom.llm.anchors import WORD_BYTES, MatchRule, extract_contexts, word_digests

TEXTS = st.lists(st.text("ab \n", max_size=40).map(str.encode), min_size=1, max_size=6)


def assert_windows_are_placed_by_content(texts, rules):
    """Assert that each window belongs to exactly one context and identical windows share an anchor and bucket."""
    contexts_by_text = extract_contexts(texts, rules).to_pylist()
    for rule in rules:
        placements = defaultdict(set)
        for text, contexts in zip(texts, contexts_by_text, strict=True):
            data = word_digests(text) if rule.by_words else text
            windows = [
                (start + shift, context["bucket"], context["lead"] - shift)
                for context in contexts
                if context["by_words"] == rule.by_words
                for start in context["starts"]
                for shift in range(0, context["size"] - rule.min_length + 1, rule.step)
            ]
            assert sorted(pos for pos, _, _ in windows) == list(
                range(0, len(data) - rule.min_length + 1, rule.step)
            )
            for pos, bucket, anchor_offset in windows:
                assert 0 <= anchor_offset < rule.choices
                placements[data[pos : pos + rule.min_length]].add(
                    (bucket, anchor_offset)
                )
        assert all(
            len(window_placements) == 1 for window_placements in placements.values()
        )


@settings(deadline=None, max_examples=200)
@given(TEXTS, st.integers(2, 24), st.integers(1, 5))
def test_contexts_cover_each_window_once_regardless_of_batching(
    texts, min_length, min_words
):
    rules = [MatchRule(min_length), MatchRule(WORD_BYTES * min_words, by_words=True)]
    assert_windows_are_placed_by_content(texts, rules)
    assert extract_contexts(texts, rules).to_pylist() == [
        extract_contexts([text], rules).to_pylist()[0] for text in texts
    ]


@settings(deadline=None, max_examples=200)
@given(TEXTS, st.integers(2, 24), st.integers(1, 5))
def test_bucket_weight_counts_occurrences_for_byte_rules_and_texts_for_word_rules(
    texts, min_length, min_words
):
    weights = Counter()
    bucket_members = defaultdict(set)
    contexts_by_text = extract_contexts(
        texts, [MatchRule(min_length), MatchRule(WORD_BYTES * min_words, by_words=True)]
    ).to_pylist()
    for text_index, contexts in enumerate(contexts_by_text):
        for context in contexts:
            weights[context["bucket"]] += context["weight"]
            bucket_members[context["bucket"]] |= (
                {text_index}
                if context["by_words"]
                else {(text_index, pos) for pos in context["starts"]}
            )
    assert weights == {
        bucket: len(members) for bucket, members in bucket_members.items()
    }


def test_long_and_repetitive_texts_are_bucketed_by_content():
    text = bytes(random.Random(1).choices(b"abcde ", k=70_000))
    texts = [text, b"", b"z" * 70_000, b"shifted " + text]
    assert_windows_are_placed_by_content(
        texts, [MatchRule(400), MatchRule(400, by_words=True)]
    )
