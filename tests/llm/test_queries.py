import duckdb
import pytest

from roadbeat.llm import queries, sql
from roadbeat.llm.__main__ import main
from tests.comparing import assert_tables_equal
from tests.frames import make_df
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_near_duplicate,
    generate_text,
)


@pytest.fixture(scope="module", params=["sample", "odd"])
def corpus_dir(request, spark, data_root, tmp_path_factory):
    if request.param == "sample":
        return data_root / "sf0.001"
    data_dir = tmp_path_factory.mktemp("corpus")
    base_text = generate_text(1, 120)
    texts = [
        *EDGE_CASE_TEXTS[:-1],
        *EDGE_CASE_TEXTS[:-1],
        base_text,
        base_text.upper(),
        make_near_duplicate(base_text, 1, 1),
        f" {base_text}\r\n{generate_text(2, 40)}",
    ]
    vectors = [
        [1.0, 0.0],
        [1.0, 0.0],
        [3.0, 0.9],
        [1.0, 0.6],
        [0.0, 0.0],
        None,
        [],
        [None, 1.0],
        [float("nan"), 1.0],
    ]
    tables = {
        "documents": make_df(spark, DOCS_SCHEMA, list(enumerate(texts))),
        "benchmark": make_df(
            spark,
            "item_id long, text string",
            [(9, base_text[:200]), (10, "ONE"), (11, None), (2, base_text)],
        ),
        "embeddings": make_df(
            spark, "vec_id long, embedding array<float>", list(enumerate(vectors))
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(data_dir / f"{name}.parquet"))
    return data_dir


@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, corpus_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            path = corpus_dir / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        expected = connection.sql(sql.get_statement(name)).to_arrow_table()
    assert_tables_equal(
        getattr(queries, name)(spark, str(corpus_dir)).toArrow(), expected
    )


def test_cli_saves_query_result(spark, data_root, tmp_path):
    main(
        f"packed_token_files --data {data_root}/sf0.001 --output {tmp_path}/tokens --save {tmp_path}/account".split()
    )
    result_path = tmp_path / "account"
    documents_path = data_root / "sf0.001" / "documents.parquet"
    assert (
        spark.read.parquet(str(result_path)).count()
        == spark.read.parquet(str(documents_path)).count()
    )
    assert list(tmp_path.glob("tokens/*.tokens"))
