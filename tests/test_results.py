import pytest

from cinerank.plans import results
from cinerank.plans.sql import reference_sql
from cinerank.sources.raw import conform
from tests.conftest import sf_dir
from tests.oracle import assert_same


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, sf):
    d = sf_dir(sf)
    assert_same(results.validate_result_tables(spark, d), d, reference_sql("validate_result_tables"))


def test_a_missing_column_fails(spark):
    table = spark.createDataFrame([(1, "x")], "mid int, name string")
    with pytest.raises(ValueError, match="count"):
        conform(table, results.RECORDS["rating_counts"], "rating_counts")
