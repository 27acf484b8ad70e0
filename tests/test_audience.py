import pytest

from playtrail.operators import audience
from tests.helpers import assert_same_rows, duck, duck_rows, spark_rows


@pytest.mark.parametrize("name", ["rolling_active_users", "user_retention", "user_sessions"])
def test_audience_matches_sql(spark, sf01, odd, name):
    for tables in (sf01, odd):
        want = duck_rows(duck(tables), getattr(audience, f"{name.upper()}_SQL"))
        assert_same_rows(spark_rows(getattr(audience, name)(spark, tables)), want)
