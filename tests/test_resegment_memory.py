from __future__ import annotations

from tests.comparing import assert_rows
from topicloom.operators import lexicon
from topicloom.plans import segmentation
from topicloom.sources.inputs import Inputs


def test_arrow_batch_size_is_bounded_for_long_articles(
    spark, empty_tables, output, monkeypatch
):
    original_text_batches = lexicon.text_batches

    def reject_large_batches(batches, **options):
        for batch in batches:
            if batch.nbytes > 3 << 20:
                raise MemoryError(f"{batch.nbytes} bytes at once")
            yield from original_text_batches([batch], **options)

    articles = spark.range(1500, numPartitions=1).selectExpr(
        "id", "if(id = 7, '山水', repeat('😀', 1000)) AS text"
    )
    monkeypatch.setattr(lexicon, "text_batches", reject_large_batches)
    monkeypatch.setattr(Inputs, "article_texts", lambda *_: articles)
    monkeypatch.setattr(
        Inputs,
        "addition_lines",
        lambda _: spark.sql("SELECT 1L AS line_id, '山水' AS line"),
    )
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    assert_rows(
        segmentation.resegment_after_additions(spark, empty_tables, output=output),
        [(7, 2, 1, ["山水"])],
    )
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )
