import math
import zlib
from collections import Counter

import pyarrow as pa
import pytest
import regex
from pyspark.sql.functions import lit

from stridebeat.llm import queries
from stridebeat.llm.corpus import read_table
from stridebeat.llm.language import identify_language, train_language_model
from stridebeat.operators.frames import create_literal_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = {"aa": "ta ri mon el sha ku ve or", "bb": "gü tz ach ei el pf ung be"}
TRAINING = [
    (lang, generate_text(300, seed, syllables))
    for lang, syllables in SYLLABLES.items()
    for seed in range(3)
]
TRAINING += [("bb", "tarimonshaku"), ("aa", None), ("aa", "1 2 3"), (None, "qqq www")]


@pytest.fixture(scope="module")
def model(spark):
    training_df = create_literal_df(spark, TRAINING, "lang string, text string")
    return train_language_model(with_conflicting_columns(training_df))


def extract_words(text):
    return regex.findall(r"[\p{L}\p{M}]+", (text or "").lower())


def features(word, ngram_size):
    padded = f" {word} "
    return (
        [padded[i : i + ngram_size] for i in range(len(padded) - ngram_size + 1)]
        if ngram_size
        else [word]
    )


def reference_detect_language(text):
    counts = {
        (lang, ngram_size): Counter() for lang in SYLLABLES for ngram_size in range(5)
    }
    for (lang, ngram_size), counter in counts.items():
        for word in [
            w
            for label, sample in TRAINING
            if label == lang
            for w in extract_words(sample)
        ]:
            counter.update(features(word, ngram_size))
    log_scores = dict.fromkeys(SYLLABLES, 0.0)
    for word in extract_words(text):
        for ngram_size in (0, 4, 3, 2, 1):
            known_features = [
                f
                for f in features(word, ngram_size)
                if any(counts[x, ngram_size][f] for x in log_scores)
            ]
            for lang in log_scores:
                probs = [
                    counts[lang, ngram_size][f] / counts[lang, ngram_size].total()
                    for f in known_features
                ]
                log_scores[lang] += sum(
                    math.log(prob or 1e-7) / len(known_features) for prob in probs
                )
            if known_features:
                break
    best_lang = max(log_scores, key=log_scores.get)
    temperature = math.sqrt(len(extract_words(text)))
    return best_lang, 1 / sum(
        math.exp((score - log_scores[best_lang]) / temperature)
        for score in log_scores.values()
    )


def test_scores_match_python_reference(model):
    texts = [
        "el",
        "Güpfxx, shakuzz!",
        "z",
        "ü",
        "qqq",
        "ta-ach el'ei",
        generate_text(9, 9, "ta gü x"),
    ]
    for text, prediction in zip(texts, model.identify(pa.array(texts)).to_pylist()):
        lang, score = reference_detect_language(text)
        assert prediction == {"lang": lang, "score": pytest.approx(score)}


def test_known_word_takes_precedence_over_character_ngrams(model):
    predictions = model.identify(pa.array(["Tarimonshaku", "tarimonshakuve"])).field(
        "lang"
    )
    assert predictions.to_pylist() == ["bb", "aa"]


def test_accuracy_on_held_out_documents(spark, sample_data):
    docs = read_table(spark, sample_data, "documents")
    rows = (
        queries.predicted_languages(spark, sample_data).join(docs, "doc_id").collect()
    )
    assert len(rows) == docs.count()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_handles_edge_case_rows(spark, model):
    rows = (
        make_edge_case_documents(spark)
        .select("text", identify_language("text", model))
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS)
    for text, (lang, score) in rows:
        assert (
            (lang in SYLLABLES and 0.5 <= score <= 1)
            if extract_words(text)
            else (lang == "und")
        )


def test_model_without_labelled_data_predicts_undetermined(spark):
    for docs in (
        make_edge_case_documents(spark),
        make_documents(spark, []).withColumn("lang", lit("aa")),
    ):
        prediction = identify_language("text", train_language_model(docs))
        assert {tuple(row[0]) for row in docs.select(prediction).collect()} <= {
            ("und", 0.0)
        }


def test_rejects_model_exceeding_max_entries(spark):
    with pytest.raises(ValueError, match="min_frequency"):
        training_df = create_literal_df(spark, TRAINING, "lang string, text string")
        train_language_model(training_df, max_entries=10)
