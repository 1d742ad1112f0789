"""CSV-line parsing, the clean-data command's outputs, and saved-chain round trips."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tabprep.errors import ColumnNotFoundError
from tabprep.plans import encoding, pooled
from tabprep.sources.tables import MANIFEST_LINES_SCHEMA
from tests.conftest import data_dir

# Made-up export lines: one train file (BOM, CRLF, quoted fields, blank line,
# repeated header, a duplicate passenger, malformed lines) and one test file
# with its own column order and NA tokens.
TRAIN = "exports/a/train.csv"
TEST = "exports/a/test.csv"
LINES = [
    (TRAIN, 1, "﻿PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\r"),
    (TRAIN, 2, '1,0,3,"Doe, Mr. John",male,22.0,1,0,T/9 10001,6.75,,S\r'),
    (TRAIN, 3, '"2","1","1","Roe, Mrs. Ann ""Annie""","female","38.0","1","0","XY 20002","61.25","Z11","C"\r'),
    (TRAIN, 4, "\r"),
    (TRAIN, 5, "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked\r"),
    (TRAIN, 6, '1,0,3,"Doe, Mr. John",male,22.0,1,0,T/9 10001,6.75,,S\r'),
    (TRAIN, 7, '3,1,3,"Poe, Miss. Kim",female,about 30,0,0,ABC/D. 3000003,8.5,,S\r'),
    (TRAIN, 8, '4,1,first,"Lee, Mr. Bo",male,35.0,1,0,400004,44.5,Z222,S\r'),
    (TRAIN, 9, ',1,1,"Kay, Mr. Al",male,35.0,1,0,400004,44.5,Z222,S\r'),
    (TRAIN, 10, '5,0,3,"Unbalanced, Mr. X,male,35.0,0,0,500005,9.5,,S\r'),
    (TRAIN, 11, "6,0,3,Short,male\r"),
    (TEST, 1, "Name,PassengerId,Pclass,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"),
    (TEST, 2, '"Zed, Mr. Q",892,3,male,NA,0,0,600006,NA,NA,Q'),
    (TEST, 3, '"Yu, Mrs. R",893,3,female,47.0,1,0,700007,7.0,NA,S'),
]


@pytest.fixture
def lines(spark):
    rows = [(i + 1, f, n, text) for i, (f, n, text) in enumerate(LINES)]
    return spark.createDataFrame(rows, MANIFEST_LINES_SCHEMA)


def test_prepare_data_writes_by_split_and_rerun_replaces(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="tabprep-prep-"), "interim")
    first = pooled.prepare_data(spark, data_dir("sf0.001"), out_dir=out)
    n = first.count()
    assert n == first.select("PassengerId").distinct().count()
    assert first.where(F.col("Age").isNull()).count() == 0
    again = pooled.prepare_data(spark, data_dir("sf0.001"), out_dir=out)
    assert again.count() == n
    train_only = spark.read.parquet(os.path.join(out, "split=train"))
    test_only = spark.read.parquet(os.path.join(out, "split=test"))
    assert train_only.count() + test_only.count() == n
    assert test_only.where(F.col("Survived").isNotNull()).count() == 0


def test_missing_column_fails_before_work(spark):
    train = spark.read.parquet(os.path.join(data_dir("sf0.001"), "passenger_train.parquet")).drop("Fare")
    with pytest.raises(ColumnNotFoundError):
        pooled.PassengerCleaner().fit(train.withColumn("split", F.lit("train")))


def test_encoding_chain_round_trip(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="tabprep-chain-"), "chain")
    out = encoding.chain_fit_transform(spark, data_dir("sf0.001"), path=path)
    again = encoding.chain_fit_transform(spark, data_dir("sf0.001"), path=path)
    assert sorted(out.collect()) == sorted(again.collect())
    assert PipelineModel.load(path).stages[0].feature_names()[0] == "Pclass"


def test_test_rows_do_not_move_train_values(spark):
    _, features, _, _ = pooled.pooled_features(spark, data_dir("sf0.001"))
    tested = F.col("split") == "test"
    changed = features.withColumns({"SurvivalRate": F.when(tested, 9.0).otherwise(F.col("SurvivalRate")),
                                    "Sex": F.when(tested, "male").otherwise(F.col("Sex"))})

    def train_rows(table):
        return sorted(pooled.encode_features(table)[0].where("split = 'train'").collect(), key=lambda r: r["PassengerId"])

    assert train_rows(changed) == train_rows(features)


def test_csv_round_trip(spark):
    from tabprep.sources import sinks
    from tabprep.sources.tables import TRAIN_SCHEMA, read_train

    train = read_train(spark, data_dir("sf0.001"))
    path = os.path.join(tempfile.mkdtemp(prefix="tabprep-csv-"), "train")
    sinks.write_csv(train, path)
    back = sinks.read_passenger_csv(spark, path, TRAIN_SCHEMA)
    assert sorted(back.collect()) == sorted(train.collect())


def test_missing_parquet_column_fails_before_reading(spark, tmp_path):
    from tabprep.sources.tables import read_table

    src = spark.read.parquet(os.path.join(data_dir("sf0.001"), "passenger_train.parquet")).drop("Fare")
    folder = tmp_path / "data"
    src.write.parquet(str(folder / "passenger_train.parquet"))
    with pytest.raises(ColumnNotFoundError) as err:
        read_table(spark, str(folder), "passenger_train")
    assert "Fare" in str(err.value) and "PassengerId" in str(err.value)
