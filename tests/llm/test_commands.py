"""Tests for the corpus CLI commands. All texts and email addresses are synthetic."""

from itertools import count

import pytest

from stridebeat.llm.cli import main
from stridebeat.llm.corpus import get_tokenizer_path
from stridebeat.llm.settings import SENTENCEPIECE_MODEL_FILE, WORD_TOKENIZER_FILE
from stridebeat.operators.frames import create_literal_df
from tests.llm.corpora import unpack_token_ids, generate_text
from tests.support import assert_same_rows

DOCS = [
    (1, generate_text(90, 1)),
    (2, generate_text(90, 1)),
    (3, "write to someone@example.org"),
]
ENCODER_ARGS = "--tokenizer", get_tokenizer_path(WORD_TOKENIZER_FILE), "--end-id", "7"


@pytest.fixture
def new_path(tmp_path):
    counter = count()
    return lambda: str(tmp_path / f"folder {next(counter)}")


@pytest.fixture
def stored(spark, new_path):
    """Provide a function that writes rows as Parquet and returns the path."""

    def write_parquet(rows, schema="doc_id long, text string"):
        create_literal_df(spark, rows, schema).write.parquet(path := new_path())
        return path

    return write_parquet


@pytest.fixture
def run(spark, new_path):
    """Provide a function that runs a command, asserts success and returns the output path."""

    def run_command(name, input_path, *options):
        assert (
            main(
                [
                    name,
                    "--input",
                    input_path,
                    "--output",
                    output_path := new_path(),
                    *options,
                ]
            )
            == 0
        )
        return output_path

    return run_command


@pytest.mark.parametrize(
    "name, options, expected",
    [
        ("filter-quality", [], DOCS[:2]),
        ("drop-near-duplicates", [], DOCS[::2]),
        ("drop-repeats", ["--all-copies"], [(1, ""), (2, ""), DOCS[2]]),
        ("redact", [], [*DOCS[:2], (3, "write to [EMAIL]")]),
    ],
)
def test_cleaning_commands(spark, run, stored, name, options, expected):
    assert_same_rows(spark.read.parquet(run(name, stored(DOCS), *options)), expected)


def test_identify_language_trains_on_examples_table(spark, run, stored):
    english_text = "for example, someone could write to us"
    examples_path = stored(
        [(generate_text(90), "aa"), (english_text, "en")], "text string, lang string"
    )
    predictions_df = spark.read.parquet(
        run("identify-language", stored(DOCS), "--examples", examples_path)
    )
    assert_same_rows(
        predictions_df.select("doc_id", "language.lang"),
        [(1, "aa"), (2, "aa"), (3, "en")],
    )


def test_packed_sequences_contain_same_ids_as_token_files(spark, run, stored):
    docs_path = stored(DOCS)
    tokens_df = spark.read.parquet(
        run("read-tokens", run("write-tokens", docs_path, *ENCODER_ARGS))
    )
    packed_df = spark.read.parquet(
        run("pack", docs_path, *ENCODER_ARGS, "--capacity", "64")
    )
    documents, sequences = (
        [unpack_token_ids(row.ids) for row in df.collect()]
        for df in (tokens_df, packed_df)
    )
    assert [ids[-1] for ids in documents] == [7] * 3 and max(map(len, sequences)) == 64
    assert sorted(sum(sequences, [])) == sorted(sum(documents, []))


def test_sentencepiece_round_trip(spark, run, stored):
    model_args = "--model", get_tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    decoded_path = run(
        "decode-pieces", run("encode-pieces", stored(DOCS), *model_args), *model_args
    )
    assert_same_rows(spark.read.parquet(decoded_path), DOCS)


def test_search_uses_saved_vector_index(spark, run, stored):
    schema = "vec_id long, embedding array<double>"
    index_path = run(
        "index-vectors", stored([(1, [1.0, 0.0]), (2, [0.0, 1.0])], schema)
    )
    results_path = run(
        "search",
        stored([(9, [0.25, 0.5])], schema),
        "--index",
        index_path,
        "--top",
        "1",
    )
    assert_same_rows(spark.read.parquet(results_path), [(9, 1, 2, 32 * 64)])


def test_warc_round_trip(spark, run, stored):
    pages = [
        (page_id, f"https://example.org/{page_id}", "<p>same</p>") for page_id in (1, 2)
    ]
    warc_path = run(
        "write-warc", stored(pages, "page_id long, url string, html string")
    )
    records_df = spark.read.parquet(run("read-warc", warc_path, "--types", "response"))
    assert_same_rows(
        records_df.selectExpr("page_id", "url", "string(payload)"), pages[:1]
    )


def test_rejects_missing_input_and_existing_output(spark, stored, new_path):
    docs_path = stored(DOCS)
    assert main(["filter-quality", "--input", new_path(), "--output", new_path()]) == 1
    assert main(["filter-quality", "--input", docs_path, "--output", docs_path]) == 1
    assert_same_rows(spark.read.parquet(docs_path), DOCS)
