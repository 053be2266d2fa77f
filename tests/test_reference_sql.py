"""Every job with reference SQL returns the same rows as that SQL at sf0.01."""

import pytest

from contango.plans import queries as Q
from contango.plans.reference_sql import ORACLE_SQL
from tests.frames import diff_rows, duck, duck_rows, spark_rows


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, sf001, con, name):
    df = getattr(Q, name)(spark, sf001)
    cols, got = spark_rows(df)
    want_cols, want = duck_rows(con, ORACLE_SQL[name])
    assert [c.lower() for c in want_cols] == cols
    problems = diff_rows(got, want)
    assert not problems, "\n".join(problems)
