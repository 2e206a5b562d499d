"""Draws without a given share, on rows made up for the tests."""

from rowsift.llm.mixing import mix_documents

SCHEMA = "doc_id long, text string, lang string, source string"


def drawn(spark, rows, **options):
    found = mix_documents(spark.createDataFrame(rows, SCHEMA), share=None, **options).toPandas()
    return found.groupby(found.source.fillna("none")).probability.mean()


def test_a_stray_document_changes_the_draw_of_others_by_little(spark):
    rows = [(i, "some words of a text", "en", "a" if i % 2 else "b") for i in range(20_000)]
    before = drawn(spark, rows)
    after = drawn(spark, [*rows, (20_000, "a stray one", "en", "c"), (20_001, None, None, None)])
    assert before.min() > 0.99 and after["c"] == 1
    assert abs(after["a"] - before["a"]) < 0.01 and abs(after["b"] - before["b"]) < 0.01


def test_slack_draws_more(spark):
    rows = [(i, "some words of a text", "en", "a" if i % 10 else "b") for i in range(1000)]
    targets = {"source": {"a": 0.5, "b": 0.5}}
    strict, loose = (drawn(spark, rows, targets=targets, slack=slack) for slack in (0.0, 0.25))
    # All of b is 0.5 of the strict draw, and misses a quarter of all weight, so half of its own, in the loose one.
    assert abs(strict["a"] - 1 / 9) < 1e-3 and abs(loose["a"] - 2 / 9) < 1e-3 and strict["b"] == loose["b"] == 1
