from roadbeat.llm.lines import drop_repeated_lines
from tests.frames import make_df
from tests.llm.corpus import DOCS_SCHEMA, collect_sorted_by_id, make_docs

COPYRIGHT_NOTICE = "All rights reserved."


def test_keeps_duplicate_line_only_in_first_document(spark):
    texts = [
        f"{COPYRIGHT_NOTICE}\nfirst body\n{COPYRIGHT_NOTICE}",
        f"second body\n\t{COPYRIGHT_NOTICE.upper()}\r\nshort\n{COPYRIGHT_NOTICE}\n",
        "short\nÉcole normale",
        "école normale",
        COPYRIGHT_NOTICE,
        None,
    ]
    assert [
        tuple(row)[1:]
        for row in collect_sorted_by_id(drop_repeated_lines(make_docs(spark, texts)))
    ] == [
        (texts[0], 3, 0),
        ("second body\nshort\n", 5, 2),
        (texts[2], 2, 0),
        (texts[3], 1, 0),
        ("", 1, 1),
        (None, 1, 0),
    ]


def test_threshold_counts_distinct_documents_not_rows(spark):
    rows = [
        (1, COPYRIGHT_NOTICE),
        (1, COPYRIGHT_NOTICE),
        (None, COPYRIGHT_NOTICE),
        (2, f"{COPYRIGHT_NOTICE}\n{COPYRIGHT_NOTICE}"),
        (2, "another text"),
    ]
    docs = make_df(spark, DOCS_SCHEMA, rows)
    assert {
        row.n_dropped for row in drop_repeated_lines(docs, min_docs=3).collect()
    } == {0}
    cleaned_rows = (
        drop_repeated_lines(docs, keep_first=False).select("doc_id", "text").collect()
    )
    assert sorted(map(tuple, cleaned_rows), key=str) == [
        (1, ""),
        (1, ""),
        (2, ""),
        (2, "another text"),
        (None, COPYRIGHT_NOTICE),
    ]


def test_plan_has_no_python_udfs(spark, capsys):
    drop_repeated_lines(make_docs(spark, [COPYRIGHT_NOTICE])).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Arrow" not in plan
