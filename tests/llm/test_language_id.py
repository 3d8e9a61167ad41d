import random

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import col, lit

from plumeline.llm import queries
from plumeline.llm.corpus import read_documents
from plumeline.llm.language_id import (
    LanguageFilter,
    fit_language_filter,
    identify_languages,
)
from tests.llm.documents import (
    to_multiset,
    documents,
    make_edge_case_documents,
    generate_text,
)


@pytest.fixture(scope="module")
def invented(spark):
    """Return syllables for 11 synthetic languages (too many for a one-byte bitmask) and a filter fit on noisy labels."""
    rng = random.Random(0)
    syllables = {
        f"l{n}": ["".join(rng.choices("abcdefghiklmnoprstuéж", k=2)) for _ in range(14)]
        for n in range(11)
    }
    rows = [
        (generate_text(rng, 80, vocab), lang)
        for lang, vocab in syllables.items()
        for _ in range(30)
    ]
    rows += [(generate_text(rng, 80, vocab), "l0") for vocab in syllables.values()] + [
        (None, "l1"),
        ("no label", None),
    ]
    return syllables, fit_language_filter(
        spark.createDataFrame(rows, "text string, lang string")
    )


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    predictions_df = queries.language_predictions(spark, sample_dir).join(
        read_documents(spark, sample_dir), "doc_id"
    )
    held_out = predictions_df.where("held_out").toArrow().to_pandas()
    assert len(held_out) > 200 and (held_out.lang_pred == held_out.lang).mean() >= 0.99
    assert held_out.score.between(0, 1).all()


def test_identifies_short_texts_case_insensitively(invented):
    syllables, model = invented
    texts = [
        generate_text(random.Random(1), 8, vocab).upper()
        for vocab in syllables.values()
    ]
    assert model.identify(pa.array(texts))[0].to_pylist() == list(syllables)


def test_corrects_for_false_positives_of_saturated_filter(invented):
    syllables, model = invented
    rng = np.random.default_rng(0)
    slots = model.slots.copy()
    slots[0] |= (rng.random(slots.shape[1]) < 0.9).astype(np.uint8)
    fp_rates = np.append(np.mean(slots[0] & 1) ** 3, model.false_positive_rates[1:])
    unseen_text = generate_text(
        random.Random(2), 900, [a + b for a in "jqvwxyz" for b in "jqvwxyz"]
    )
    text = pa.array(
        [f"{generate_text(random.Random(3), 600, syllables['l5'])} {unseen_text}"]
    )
    assert LanguageFilter(model.languages, slots, 0 * fp_rates).identify(text)[
        0
    ].to_pylist() == [model.languages[0]]
    assert LanguageFilter(model.languages, slots, fp_rates).identify(text)[
        0
    ].to_pylist() == ["l5"]


def test_only_texts_without_letters_are_undetermined(spark, invented):
    rows = [*make_edge_case_documents(), (200, "12 + 3 € 🙂"), (201, "ᚠᚢᚦ")]
    predictions = identify_languages(
        documents(spark, rows, ["lang_pred", "score", "lang"]), invented[1]
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        assert (row.lang_pred == "und") == (
            regex.search(r"\p{L}", row.text or "") is None
        )
        assert 0 <= row.score <= (row.lang_pred != "und")


def test_empty_training_set_predicts_undetermined(spark):
    model = fit_language_filter(documents(spark, [], ["lang"]))
    assert to_multiset(
        identify_languages(documents(spark, [(1, "text")]), model), "lang_pred"
    ) == {("und",): 1}
    assert identify_languages(documents(spark, []), model).collect() == []


def test_rejects_too_many_languages(spark):
    train_df = spark.range(3).select(lit("text").alias("text"), col("id").alias("lang"))
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_language_filter(train_df, max_languages=2)
