"""Every stage of the pipeline on small rows made up for the test."""

import random

import corpus_pipeline


def test_stages_take_effect_in_order(spark):
    words = {"en": "the house of rain and stone with many small birds under water".split(),
             "de": "das haus und der regen über kleine vögel unter dem wasser steht".split()}

    def prose(seed, lang, n=100):
        draw = random.Random(seed)
        return " ".join(draw.choice(words[lang]) + draw.choice(["", "s", "er"]) for _ in range(n))

    rows = [(i, prose(i, lang), lang, "web", 1) for i, lang in enumerate(["en", "de"] * 150)]
    near = rows[0][1].split()
    near[50] = "changed"
    rows += [(1000, rows[0][1].replace(" ", "  "), "en", "web", 1), (1001, " ".join(near), "en", "web", 1),
             (1002, "xqzjk vwpqx " * 40, None, "web", 1), (1003, None, "en", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, "").collect(), docs.schema)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept.append({r.doc_id for r in docs.collect()})
    languages, exact, close, mixed = kept
    assert not {1002, 1003} & languages and {1000, 1001} < languages and len(languages) > 290
    assert languages - exact == {0} and len({1000, 1001} & close) == 1 and len(exact - close) == 1
    assert len(mixed) > 0.9 * len(close)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, "").collect()
    assert {r.doc_id for r in pieces} == mixed and len({r.sequence_id for r in pieces}) < len(mixed)


def test_ids_of_kept_documents_are_joined_by_sorting(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], "doc_id long, text string")
    kept = corpus_pipeline._keep(docs, docs.filter("doc_id = 1 or doc_id is null"))
    assert "Broadcast" not in kept._jdf.queryExecution().executedPlan().toString()
    assert {r.text for r in kept.collect()} == {"a", "c"}
