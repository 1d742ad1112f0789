"""Imputation and derived columns as two routings of stages and functions."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import bands, text
from ..operators.impute import ModeImputer, WithinClassImputer
from ..operators.routing import FunctionStage, SideBySide
from ..session import run_dir
from . import pooled
from .derived import RAW_TITLE_SQL, SURNAME_SQL

COLUMNS = ["split", "PassengerId", "Pclass", "Sex", "Age", "Ticket", "Fare", "Embarked", "Deck", "Family", "Title", "FamilySizeGroup"]


def fill_routes() -> SideBySide:
    """Nulls of Age, Fare and Embarked, each from its own statistic."""
    return SideBySide([
        ("age", WithinClassImputer(column="Age", classCols=["Sex", "Pclass"], strategy="median"), ["Age"]),
        ("fare", WithinClassImputer(column="Fare", classCols=["Pclass", "SibSp", "Parch"], strategy="median"), ["Fare"]),
        ("port", ModeImputer(column="Embarked"), ["Embarked"]),
    ])


def derive_routes(title_groups: dict[str, str]) -> SideBySide:
    """Deck, family, title and household band from the raw columns, by plain functions of columns."""
    def title(name: Column) -> Column:
        return pooled.merged_title(name, title_groups)

    def household(siblings: Column, parents: Column) -> Column:
        return bands.fixed_bins(bands.household_size(siblings, parents))

    return SideBySide([
        ("deck", FunctionStage(text.deck, ["Cabin"], "Deck"), ["Cabin"]),
        ("family", FunctionStage(text.surname, ["Name"], "Family"), ["Name"]),
        ("title", FunctionStage(title, ["Name"], "Title"), ["Name"]),
        ("household", FunctionStage(household, ["SibSp", "Parch"], "FamilySizeGroup"), ["SibSp", "Parch"]),
    ])


def routed_stages(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Fill and derive columns of both splits by routings learned on train rows, saved and reloaded."""
    rows = pooled.load_rows(spark, data_dir).drop("Survived")
    train = rows.where(F.col("split") == "train")
    filled = fill_routes().fit(train)
    derived = derive_routes(pooled.title_groups(spark, data_dir)).fit(filled.transform(train))
    path = path or run_dir(spark, "routings")
    PipelineModel([filled, derived]).write().overwrite().save(path)
    return PipelineModel.load(path).transform(rows).select(*COLUMNS)


ROUTED_STAGES_SQL = f"""
WITH c AS ({pooled.PREPARE_DATA_SQL}),
m AS (SELECT Embarked FROM passenger_train WHERE Embarked IS NOT NULL GROUP BY Embarked
      ORDER BY count(DISTINCT PassengerId) DESC, Embarked COLLATE "C" LIMIT 1),
raw AS (SELECT DISTINCT PassengerId, Embarked AS port FROM passenger_train
        UNION ALL SELECT DISTINCT PassengerId, Embarked FROM passenger_test)
SELECT split, PassengerId, Pclass, Sex, Age, Ticket, Fare, coalesce(port, (SELECT Embarked FROM m)) AS Embarked, Deck,
       {SURNAME_SQL} AS Family, coalesce(g.group_value, {RAW_TITLE_SQL}) AS Title,
       CASE WHEN SibSp + Parch + 1 <= 0 THEN NULL WHEN SibSp + Parch + 1 <= 1 THEN 'Alone' WHEN SibSp + Parch + 1 <= 4 THEN 'Small'
            WHEN SibSp + Parch + 1 <= 6 THEN 'Medium' ELSE 'Large' END AS FamilySizeGroup
FROM c JOIN raw USING (PassengerId)
LEFT JOIN (SELECT DISTINCT raw_value, group_value FROM category_groups WHERE field = 'Title') g ON g.raw_value = {RAW_TITLE_SQL}"""
