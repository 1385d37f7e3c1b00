"""Test every query against its reference SQL, if any, on the sample, messy and empty feeds."""

from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrame

from courtledger.catalog import QUERIES
from courtledger.workspace import spool
from tests.comparing import assert_matches_sql, physical_plan
from tests.concurrently import submit_selected_checks
from tests.statements import QUERIES_WITHOUT_SQL, get_query_sql

_UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)
_ACTIONS = ("checkpoint", "collect", "count", "isEmpty", "toArrow")
_AUDIT_PLANS_KEY = "spark.courtledger.tests.auditPlans"


def assert_scalable(df: DataFrame) -> None:
    plan = physical_plan(df)
    assert not [operator for operator in _UNSCALABLE_OPERATORS if operator in plan]


@pytest.fixture(scope="module")
def audited_actions(spark) -> Iterator[None]:
    """Patch DataFrame actions and writes to check the physical plan in sessions that opt in."""

    def with_plan_audit(action: Callable) -> Callable:
        def wrapper(df: DataFrame, *args, **kwargs):
            if df.sparkSession.conf.get(_AUDIT_PLANS_KEY, "false") == "true":
                assert_scalable(df)
            return action(df, *args, **kwargs)

        return wrapper

    df_class = type(spark.range(0))
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(
            df_class, "write", property(with_plan_audit(df_class.write.fget))
        )
        for name in _ACTIONS:
            monkeypatch.setattr(
                df_class, name, with_plan_audit(getattr(df_class, name))
            )
        yield


@pytest.fixture(scope="module")
def query_checks(request, spark, samples, messy, feed_of, audited_actions):
    folders = {
        "sample": str(samples / "sf0.001"),
        "messy": messy.folder,
        "empty": feed_of().folder,
    }

    def check_query(name: str, feed: str) -> None:
        session = spark.newSession()
        session.conf.set(_AUDIT_PLANS_KEY, feed == "sample")
        result = QUERIES[name](session, folders[feed])
        if name in QUERIES_WITHOUT_SQL:
            assert result.toArrow().num_rows or feed == "empty"
        else:
            assert_matches_sql(result, get_query_sql(name), folders[feed])
        assert_scalable(result)

    yield from submit_selected_checks(request, check_query)


@pytest.mark.parametrize("feed", ["sample", "messy", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_expected_rows(request, query_checks, name, feed):
    query_checks[request.node].result()


def test_plan_audit_detects_operators_upstream_of_spool(spark, audited_actions):
    session = spark.newSession()
    session.conf.set(_AUDIT_PLANS_KEY, True)
    with pytest.raises(AssertionError):
        spool(session.range(2).crossJoin(session.range(2).toDF("other")))
