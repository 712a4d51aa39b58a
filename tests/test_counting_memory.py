from __future__ import annotations

from topicloom.operators import new_words


def test_ngram_counts_are_aggregated_across_bounded_chunks(spark, monkeypatch):
    original_count_grams = new_words.count_grams

    def count_with_size_limit(text, max_length):
        if len(text) > 400_000:
            raise MemoryError(f"{len(text)} characters at once")
        return original_count_grams(text, max_length)

    monkeypatch.setattr(new_words, "count_grams", count_with_size_limit)
    texts_df = spark.range(1000, numPartitions=1).selectExpr(
        "repeat('山水。山水，山水！', 120) AS text"
    )
    known_words_df = spark.createDataFrame([], "word string")
    criteria = new_words.NewWordCriteria(min_cohesion=0.5)
    result_df = new_words.discover_words(texts_df, known_words_df, criteria)
    assert result_df.select("word", "occurrences").collect() == [("山水", 360_000)]
