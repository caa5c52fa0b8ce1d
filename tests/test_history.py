"""Product histories and snapshot comparison by their laws and against plain loops over the same rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from handmade import T0, edit, m, write_tables
from nutrispark.plans import history
from nutrispark.plans.warehouse import read_snapshot
from nutrispark.sources.raw import OFF_EDITS_SCHEMA, ORD, read_raw


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("raw")))


def texts(df):
    return sorted(map(str, df.collect()))


def test_late_edit_splits_a_span(spark, root):
    products, feed = read_raw(spark, root, "off_products"), read_raw(spark, root, "off_edits")
    late = spark.createDataFrame([edit(9, "002", 5, "update", "late"), edit(9, "002", 5, "update", "late")], OFF_EDITS_SCHEMA).withColumn(ORD, F.lit(99).cast("long"))
    before = history.product_versions(products, feed)
    after = history.product_versions(products, feed.unionByName(late))
    minutes = [(r.valid_from - T0).total_seconds() / 60 for r in after.where("code = '002'").orderBy("valid_from").collect()]
    assert minutes == [1, 5, 10] and before.where("code = '002'").count() == 2
    assert after.count() == before.count() + 1

    def name_at(minute):
        return {r.code: r.name for r in history.catalog_at(after, T0 + dt.timedelta(minutes=minute)).collect()}

    assert name_at(4)["002"] == "Öl" and name_at(5)["002"] == "late" and name_at(10)["002"] == "Huile"
    assert "004" in name_at(16) and "004" not in name_at(20) and "006" not in name_at(29)


def test_reformulations_pass_over_silent_versions(spark):
    schema = "code string, valid_from int, nutriments array<struct<name:string,value:double,per_100g:double,unit:string>>"
    rows = [("a", 1, [m("fat", 5.0), m("sodium", 0.5)]), ("a", 2, None), ("a", 3, [m("fat", 5.0), m("fat", None)]),
            ("a", 4, [m("fat", 6.0), m("sodium", float("nan"))]), ("a", 5, [m("fat", 6.0), m("sodium", 0.25), m("proteins", 1.0)]), ("b", 6, [m("fat", 1.0)])]
    found = history.reformulations(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found)) == [("a", "fat_g", 4, 5.0, 6.0), ("a", "sodium_mg", 5, 500.0, 250.0)]
