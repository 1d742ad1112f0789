"""Stages side by side, user functions as stages, and their saved copies."""

from __future__ import annotations

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexer
from pyspark.sql import functions as F

from tabprep.operators.encode import StandardScaler
from tabprep.operators.impute import ModeImputer, WithinClassImputer
from tabprep.operators.routing import FunctionStage, SideBySide, SideBySideModel
from tabprep.plans import pooled, routed
from tests.conftest import assert_same_rows, data_dir

ROWS = [(1, "a", 1.0, "x"), (2, "b", None, "x"), (3, "a", 5.0, None), (4, None, 3.0, "y")]


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(ROWS, "id long, kind string, size double, port string")


def routes(order=1):
    return [
        ("fill", WithinClassImputer(column="size", strategy="mean"), ["size"]),
        ("port", ModeImputer(column="port"), []),
        ("code", StringIndexer(inputCol="kind", outputCol="code", handleInvalid="keep"), ["kind"]),
        ("twice", FunctionStage(lambda size: size * 2, ["size"], "double_size", "double"), ["size"]),
    ][::order]


def listed(df, columns):
    return sorted(map(tuple, df.select(*columns).collect()))


def test_stages_see_the_input_and_consume_their_columns(rows, tmp_path):
    model = SideBySide([r for r in routes() if r[0] != "port"]).fit(rows)
    out = model.transform(rows)
    assert out.columns == ["id", "port", "size", "code", "double_size"]
    # the function gets the null that the imputer fills in its own output only
    assert listed(out, ["id", "size", "double_size"]) == [(1, 1.0, 2.0), (2, 3.0, None), (3, 5.0, 10.0), (4, 3.0, 6.0)]
    model.write().save(str(tmp_path / "routes"))
    again = SideBySideModel.load(str(tmp_path / "routes")).transform(rows)
    assert again.columns == out.columns and listed(again, out.columns) == listed(out, out.columns)


def test_order_of_stages_and_other_stages_change_no_value(rows):
    columns = ["id", "size", "code", "double_size"]
    kept = [r for r in routes() if r[0] != "port"]
    first = listed(SideBySide(kept).fit(rows).transform(rows), columns)
    assert listed(SideBySide(kept[::-1]).fit(rows).transform(rows), columns) == first
    other = [r if r[0] != "twice" else ("twice", FunctionStage(lambda c: c - 1, ["size"], "less"), ["size"]) for r in kept]
    assert listed(SideBySide(other).fit(rows).transform(rows), columns[:3]) == [r[:3] for r in first]


def test_rest_is_dropped_but_for_keys(rows):
    scaler = ("scale", StandardScaler(inputCols=["size"]), ["size"])
    assert SideBySide([scaler], keep_rest=False, keys=["id"]).fit(rows).transform(rows).columns == ["id", "size"]


def test_clashing_outputs_are_refused(rows):
    with pytest.raises(ValueError, match="exist already"):  # port is not given to the stage, so it stays
        SideBySide(routes()).fit(rows).transform(rows)
    twice = [("one", FunctionStage(F.upper, ["kind"], "k"), []), ("two", FunctionStage(F.lower, ["kind"], "k"), [])]
    with pytest.raises(ValueError, match="exist already"):
        SideBySide(twice).fit(rows).transform(rows)
    with pytest.raises(ValueError, match="repeat"):
        SideBySide([twice[0], twice[0]])


def test_a_saved_function_may_hold_values_of_its_own(rows, tmp_path):
    groups = {"a": "first"}

    def grouped(kinds):
        return kinds.map(groups).fillna("rest")

    PipelineModel([FunctionStage(grouped, ["kind"], "group", "string")]).write().save(str(tmp_path / "f"))
    found = PipelineModel.load(str(tmp_path / "f")).transform(rows)
    assert listed(found, ["id", "group"]) == [(1, "first"), (2, "rest"), (3, "first"), (4, "rest")]


def test_routed_stages_match_sql(spark, duck):
    df = routed.routed_stages(spark, data_dir())
    found = duck.execute(routed.ROUTED_STAGES_SQL).fetchall()
    assert df.columns == [d[0] for d in duck.description]
    assert_same_rows(df, found)


def test_changed_test_rows_change_no_other_row(spark):
    rows = pooled.load_rows(spark, data_dir("sf0.001")).drop("Survived")
    train = F.col("split") == "train"
    changed = rows.withColumns({"Age": F.when(train, F.col("Age")).otherwise(99.0), "Embarked": F.when(train, F.col("Embarked")).otherwise("Z")})
    out = [routed.fill_routes().fit(r.where(train)).transform(r).where(train) for r in (rows, changed)]
    assert out[0].exceptAll(out[1]).count() == 0
