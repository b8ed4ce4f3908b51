import pytest

from roadbeat.plans import sql
from roadbeat.plans.catalogue import all_plans
from tests.comparing import assert_tables_equal, run_sql

NON_SCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@pytest.mark.parametrize("name", sql.names())
def test_plan_matches_reference_sql(spark, data_dir, capsys, monkeypatch, name):
    original_write = type(spark.range(0)).write

    def explain_and_get_writer(df):
        df.explain()
        return original_write.fget(df)

    # Check the physical plans of intermediate writes as well as that of the final result.
    monkeypatch.setattr(type(spark.range(0)), "write", property(explain_and_get_writer))
    expected = run_sql(data_dir, sql.load_statement(name))
    assert expected.num_rows > 0
    result = all_plans()[name](spark, str(data_dir))
    assert_tables_equal(result.toArrow(), expected)

    result.explain()
    physical_plans = capsys.readouterr().out
    assert not [
        operator for operator in NON_SCALABLE_OPERATORS if operator in physical_plans
    ]
