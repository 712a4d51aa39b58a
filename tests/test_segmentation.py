from __future__ import annotations

import random
from collections import Counter

import pytest

from tests import brute_force, made_up
from tests.brute_force import ReferenceSegmenter
from tests.comparing import assert_rows
from topicloom.operators.dictionary import load_ambiguity_rules
from topicloom.operators.modes import segment, segment_with_tags
from topicloom.operators.new_words import discover_compounds
from topicloom.operators.segmenter import Segmenter
from topicloom.plans import (
    dictionary,
    labelled,
    new_words,
    segmentation,
    topics,
    training,
    vocabulary,
)
from topicloom.sources.inputs import Locations


@pytest.fixture(params=["odd_tables", "sample_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def cuts(tables):
    return ReferenceSegmenter(brute_force.read_word_frequencies(tables))


def segment_articles(tables, segment_fn):
    return [
        (key, segment_fn(text)) for key, text in brute_force.contents(tables).items()
    ]


def create_dictionary_df(spark, frequencies):
    rows = [(word, "n", count) for word, count in frequencies.items()]
    return spark.createDataFrame(rows, "word string, tag string, freq int")


def make_texts_with_names(names, count=60):
    """Generate synthetic articles of rare characters, each containing all ``names``."""
    rng = random.Random(3)

    def make_filler():
        return "".join(chr(0x7000 + rng.randrange(400)) for _ in range(150))

    return [
        (
            key,
            None,
            "".join(make_filler() + name for name in names) + make_filler(),
            None,
        )
        for key in range(count)
    ]


def test_precise_segmentation(spark, tables, cuts):
    assert_rows(
        segmentation.segment_precise(spark, tables),
        segment_articles(tables, cuts.precise),
    )


def test_segmentation_uses_all_discovered_words(spark, tables, cuts):
    texts = [
        list(brute_force.strip(text)) for text in brute_force.contents(tables).values()
    ]
    discovered = {
        "".join(ngram): 10 for ngram in brute_force.find_new_words(texts, cuts.freq)
    }
    assert discovered
    assert_rows(
        segmentation.segment_with_new_words(spark, tables),
        segment_articles(tables, ReferenceSegmenter(cuts.freq | discovered).precise),
    )


def test_title_segmentation_by_mode(spark, tables, cuts):
    modes = {"Base": cuts.forward, "To": cuts.precise, "base": lambda title: []}
    titles = [
        row[:2]
        for row in made_up.read_rows(tables, "news_articles")
        if row[1] is not None
    ]
    expected = [
        (key, mode, segment_fn(title))
        for key, title in titles
        for mode, segment_fn in modes.items()
    ]
    assert_rows(segmentation.segment_titles_by_mode(spark, tables), expected)


def test_ambiguous_spans(spark, tables, cuts):
    occurrences, article_counts = Counter(), Counter()
    for text in map(brute_force.strip, brute_force.contents(tables).values()):
        boundaries = [
            {0, *(end for _, end in brute_force.spans(segment_fn(text)))}
            for segment_fn in (cuts.forward, cuts.backward)
        ]
        shared, conflicting = (
            sorted(boundaries[0] & boundaries[1]),
            boundaries[0] ^ boundaries[1],
        )
        spans = [
            text[start:end]
            for start, end in zip(shared, shared[1:])
            if conflicting & set(range(start, end))
        ]
        occurrences.update(spans)
        article_counts.update(set(spans))
    expected = [
        (
            span,
            cuts.forward(span),
            cuts.backward(span),
            occurrences[span],
            article_counts[span],
        )
        for span in article_counts
    ]
    assert expected
    assert_rows(segmentation.segment_ambiguities(spark, tables), expected)


def test_segmentation_accuracy_by_mode(spark, tables, cuts):
    sentences = brute_force.true_words(tables).values()
    expected = [
        (
            mode,
            *brute_force.score_segmentation(
                [(words, segment_fn("".join(words))) for words in sentences]
            ),
        )
        for mode, segment_fn in (("Base", cuts.forward), ("To", cuts.precise))
    ]
    assert_rows(labelled.segment_accuracy(spark, tables), expected)


def test_refitted_dictionary_is_usable_for_segmentation(spark, odd_tables, output):
    initial_freq = freq = brute_force.read_word_frequencies(odd_tables)
    for _ in range(3):
        counts = Counter(
            word
            for _, words in segment_articles(
                odd_tables, ReferenceSegmenter(freq).precise
            )
            for word in words
        )
        freq = {word: counts[word] for word in freq}
    refitted = dictionary.dictionary_frequency_refit(spark, odd_tables, output=output)
    assert_rows(refitted, [(word, initial_freq[word], freq[word]) for word in freq])
    resegmented = segmentation.segment_precise(
        spark, Locations(odd_tables, dictionary=f"{output}/dictionary")
    )
    assert_rows(
        resegmented, segment_articles(odd_tables, ReferenceSegmenter(freq).precise)
    )


@pytest.mark.parametrize("mode", ["Base", "To"])
def test_long_text_without_safe_split_point_is_segmented_as_one_chunk(spark, mode):
    texts = spark.createDataFrame([("雪" * 160_001,)], "text string")
    [row] = segment(texts, create_dictionary_df(spark, {"雪雪": 20}), mode).collect()
    assert row.words == ["雪雪"] * 80_000 + ["雪"]


def test_unknown_mode_returns_no_terms(spark):
    texts = spark.createDataFrame([(1, "天地"), (2, None)], "id int, text string")
    assert_rows(
        segment_with_tags(texts, create_dictionary_df(spark, {"天地": 1}), "nlp"),
        [(1, [])],
    )


def test_rule_parsing_keeps_last_rule_per_phrase(spark):
    lines = ["天\tn\t地人\tv", "", "天地\tn\t 人 \tv", "山水", "\tn"]
    rules = load_ambiguity_rules(
        spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")
    )
    assert_rows(
        rules, [("天地人", ["天地", "人"], ["n", "v"]), ("山水", ["山水"], [None])]
    )


def test_rule_tags_are_applied_to_matched_tokens(spark, either_way):
    lines = [(1, "天\tt\t地人\tnr"), (2, "山\t\t水")]
    rules = load_ambiguity_rules(
        spark.createDataFrame(lines, "line_id long, line string")
    )
    entries = [(word, "n", 5) for word in ("天", "天地", "山")]
    dictionary_df = spark.createDataFrame(entries, "word string, tag string, freq int")
    texts = spark.createDataFrame(
        [(1, "天天地人山水"), (2, "天地")], "id int, text string"
    )
    expected = [
        (1, [("天", "n"), ("天", "t"), ("地人", "nr"), ("山", "n"), ("水", None)]),
        (2, [("天地", "n")]),
    ]
    assert_rows(segment_with_tags(texts, dictionary_df, "Base", rules), expected)


def test_rule_table_overrides_basic_segmentation(spark, sample_tables):
    rules = {}
    segment_fn = ReferenceSegmenter(
        brute_force.read_word_frequencies(sample_tables)
    ).forward
    for _, line in sorted(made_up.read_rows(sample_tables, "ambiguity_rule_lines")):
        if tokens := [
            token for token in map(brute_force.strip, line.split("\t")[::2]) if token
        ]:
            rules["".join(tokens)] = tokens

    def apply_rules(text):
        matching_rules = {
            phrase: tokens for phrase, tokens in rules.items() if phrase in text
        }
        return (
            brute_force.segment_with_rules(text, segment_fn, matching_rules)
            if matching_rules
            else segment_fn(text)
        )

    expected = segment_articles(
        sample_tables, lambda text: apply_rules(brute_force.strip(text))
    )
    assert expected != segment_articles(sample_tables, segment_fn)
    assert_rows(
        segmentation.segment_with_ambiguity_rules(spark, sample_tables), expected
    )


@pytest.mark.parametrize("mode", ["Base", "To"])
def test_rules_override_default_segmentation(
    spark, odd_tables, tmp_path, either_way, mode
):
    reference = ReferenceSegmenter(brute_force.read_word_frequencies(odd_tables))
    segment_fn = reference.forward if mode == "Base" else reference.precise
    text = brute_force.strip(max(brute_force.contents(odd_tables).values(), key=len))
    rules = {
        text[start : start + 3]: [text[start], text[start + 1 : start + 3]]
        for start in range(0, 60, 2)
    }
    rules |= {"赵钱孙": ["赵钱孙"], "赵钱": ["赵", "钱"], "雪雪雪": ["雪", "雪雪"]}
    path = tmp_path / "ambiguity.dic"
    path.write_text(
        "\n".join("\tn\t".join(tokens) + "\tn" for tokens in rules.values()),
        encoding="utf-8",
    )

    expected = segment_articles(
        odd_tables,
        lambda content: brute_force.segment_with_rules(content, segment_fn, rules),
    )
    assert expected != segment_articles(odd_tables, segment_fn)
    locations = Locations(odd_tables, ambiguity_rules=str(path))
    assert_rows(segmentation.segment_articles(spark, locations, mode=mode), expected)


def test_rules_apply_to_jobs_downstream_of_basic_segmentation(spark, tmp_path, output):
    tables = made_up.write_tables(
        tmp_path,
        news_articles=[(1, None, "天地人" * 5, made_up.DAY)],
        news_topics=[(1, made_up.DAY, "天")],
        dictionary_lines=made_up.make_dictionary_rows(["天地", "天地人", "天地人"]),
    )
    (tmp_path / "rules").write_text("天\tn\t地人\tn", encoding="utf-8")
    source = Locations(tables, ambiguity_rules=f"{tmp_path}/rules")
    assert_rows(
        vocabulary.vocabulary_counts(spark, source),
        [("天", 5, 1, 0.5), ("地人", 5, 1, 0.5)],
    )
    assert_rows(
        topics.topic_context_words(spark, source, reach=1), [("天", "地人", 1, 9)]
    )
    assert_rows(
        training.word_vectors_update(spark, source).drop("vector"),
        [("天", 5), ("地人", 5)],
    )
    assert_rows(
        segmentation.resegment_after_additions(spark, source, output=output), []
    )
    assert_rows(
        segmentation.segmented_corpus_table(spark, output).read(),
        [(1, ["天", "地人"] * 5, 0)],
    )


def test_incremental_resegmentation_matches_full_recompute(spark, odd_tables, output):
    changed = segmentation.resegment_after_additions(
        spark, odd_tables, output=output
    ).collect()
    reference = ReferenceSegmenter(
        brute_force.read_word_frequencies(odd_tables) | {"周吴": 1, "褚卫": 1}
    )
    assert_rows(
        segmentation.resegment_after_additions(spark, odd_tables, output=output),
        changed,
    )
    stored = segmentation.segmented_corpus_table(spark, output).read()
    assert_rows(
        stored.select("id", "words"), segment_articles(odd_tables, reference.forward)
    )


def test_corpus_without_new_words_returns_placeholders(spark, tmp_path):
    tables = made_up.write_tables(
        tmp_path,
        news_articles=[(1, "", "天地人", None)],
        user_word_lines=[(1, "无\tnw")],
    )
    assert_rows(new_words.new_words_corpus(spark, tables), [("", 1, 0, 0.0, 0.0, 0.0)])
    assert_rows(new_words.new_words_unlisted(spark, tables), [("无", 0.0)])


def test_user_words_are_filtered_out_without_a_placeholder(spark, tmp_path):
    tables = made_up.write_tables(
        tmp_path,
        news_articles=make_texts_with_names(["周吴"]),
        user_word_lines=[(1, "周吴\tnw")],
    )
    assert_rows(new_words.new_words_unlisted(spark, tables), [])


def test_discovers_compounds_of_single_characters_and_new_words(
    spark, odd_tables, either_way
):
    reference = ReferenceSegmenter(
        brute_force.read_word_frequencies(odd_tables) | {"赵钱": 9}
    )
    texts = [
        *brute_force.contents(odd_tables).values(),
        *(row[2] for row in make_texts_with_names(["赵钱孙", "周吴"], 12)),
    ]
    ngrams = brute_force.find_new_words(
        list(map(reference.precise, texts)),
        reference.freq,
        lambda token: token == "赵钱"
        or (len(token) == 1 and brute_force.is_han(token)),
    )
    dictionary_df = create_dictionary_df(spark, reference.freq).selectExpr(
        "*", "word = '赵钱' AS is_new"
    )
    actual = discover_compounds(
        spark.createDataFrame(zip(texts), "text string"),
        Segmenter(dictionary_df, precise=True),
        dictionary_df,
    )
    assert {("赵钱", "孙"), ("周", "吴")} < ngrams.keys()
    assert_rows(
        actual.select("pieces", "occurrences", "cohesion", "freedom"),
        [(ngram, *ngrams[ngram]) for ngram in ngrams],
    )


def test_long_names_are_discovered_iteratively(spark, tmp_path, output):
    names = ["赵钱孙李", "周吴郑王", "赵钱孙李周吴郑王", "冯陈"]
    tables = made_up.write_tables(
        tmp_path,
        news_articles=make_texts_with_names(names),
        user_word_lines=[(1, "冯陈\tnw")],
    )
    discovered = dictionary.dictionary_self_growth(spark, tables, output=output)
    assert_rows(
        discovered.select("word", "iteration"),
        [(names[0], 1), (names[1], 1), (names[2], 2)],
    )
    segmented = segmentation.segment_precise(
        spark, Locations(tables, dictionary=f"{output}/dictionary")
    )
    assert all(
        [word for word in row.words if len(word) > 1] == names
        for row in segmented.collect()
    )
