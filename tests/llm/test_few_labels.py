"""Language models from very few labelled texts, made up for the tests."""

import pytest

from rowsift.llm.language_id import fit_language_models, predict_language

SCHEMA = "doc_id long, text string, lang string"


@pytest.mark.parametrize(("rows", "languages"), [
    ([(1, "12 !", "en"), (2, "", "de")], []),
    # Whatever part of the texts is for calibration, each of these languages has a model.
    ([(i, f"some words of text number {'x' * i}", f"l{i}") for i in range(12)] + [(20, "3", "none")], sorted(f"l{i}" for i in range(12))),
])
def test_few_labelled_texts(spark, rows, languages):
    docs = spark.createDataFrame(rows, SCHEMA)
    models = fit_language_models(docs)
    assert list(models.languages) == languages
    assert {r.lang_pred for r in predict_language(docs, models).collect()} <= {*languages, "und"}
