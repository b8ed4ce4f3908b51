import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.frames import make_df
from tests.llm.corpus import make_near_duplicate, generate_text

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
USER_COLUMNS = ("score", "n_lines", "component_id", "spans", "finding", "decoded")

STORY = generate_text(1, 300)
QUESTION = generate_text(2, 15)
MENU = "Home | News | Contact"
TEXTS = {
    1: f"{MENU}\n{STORY}",
    2: "123 456",
    3: f"{MENU}\n{generate_text(3, 20_000)}",
    4: make_near_duplicate(STORY, 0, 2),
    5: f"{generate_text(4, 50)} {QUESTION}",
    6: None,
    7: "",
    None: generate_text(5, 30),
}


def run_pipeline(spark, data_dir, rows):
    docs = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {name: lit("mine") for name in USER_COLUMNS}
    )
    docs.write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, "item_id long, text string", [(0, QUESTION)]).write.parquet(
        str(data_dir / "benchmark.parquet")
    )
    return corpus_pipeline.run(spark, str(data_dir))


def test_applies_all_stages(spark, tmp_path):
    rows = [(doc_id, text, "xx", None, None) for doc_id, text in TEXTS.items()] + [
        (8, generate_text(6, 9), None, "s", 0)
    ] * 2
    result = run_pipeline(spark, tmp_path, rows).collect()
    assert sorted(((row.doc_id, row.text) for row in result), key=str) == [
        (1, TEXTS[1]),
        (3, generate_text(3, 20_000)),
        (8, generate_text(6, 9)),
        (None, TEXTS[None]),
    ]
    assert all(
        row.round_trip
        and row.n_tokens == len(row.token_ids)
        and row.n_chars == len(row.text)
        for row in result
    )
    assert {row[name] for row in result for name in USER_COLUMNS} == {"mine"}


@pytest.mark.parametrize("rows", [[], [(1, None, None, None, None)]])
def test_empty_or_null_input_returns_no_rows(spark, tmp_path, rows):
    assert run_pipeline(spark, tmp_path, rows).collect() == []
