"""Every report with reference SQL matches it on the stored tables."""

import pytest

from tests.compare import assert_same
from venuelens.plans import jobs, oracles

NAMES = sorted(oracles.all_sql())


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, sf_medium, name):
    df = getattr(jobs, name)(spark, sf_medium)
    assert_same(df, sf_medium, oracles.all_sql()[name])
