"""The pooled design: clean, derive features over both splits, encode and scale.

``prepare_data`` (clean-data command) -> ``create_features`` ->
``engineer_features`` (engineer-features command).

Cleaning and feature derivation are fitted stages (:class:`PassengerCleaner`,
:class:`PooledFeatures`): every statistic they learn (medians, the port mode,
bin edges, ticket counts, group rates) is computed once at fit, and their
transforms are projections plus joins to those statistics.  The same fitted
stages therefore score a stream of new passengers without refitting.
"""

from __future__ import annotations

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..errors import require_columns
from ..functions.bands import case_bands, household_size
from ..functions.text import TITLE_GROUPS, deck, equals_flag, merge_values, raw_title, surname
from ..operators.aggregates import column_mode, quantile_edges
from ..operators.binning import check_distinct_edges, pooled_bin
from ..operators.encode import (
    OneHotEncoder,
    OneHotEncoderModel,
    OrdinalEncoder,
    OrdinalEncoderModel,
    StandardScaler,
    one_hot_name,
)
from ..operators.impute import group_statistic
from ..operators.persist import StatefulStage
from ..operators.relational import attach, shared_group_rate_table
from ..session import materialize, run_dir
from ..sources import sinks
from ..sources.tables import KEY, LABEL, read_category_groups, read_test, read_train, tagged_union

TRAIN_COLUMNS = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch",
                 "Ticket", "Fare", "Cabin", "Embarked"]
TEST_COLUMNS = [c for c in TRAIN_COLUMNS if c != LABEL]
CLEAN_COLUMNS = ["split", "PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp",
                 "Parch", "Ticket", "Fare", "Embarked", "Deck"]
FEATURE_COLUMNS = ["split", "PassengerId", "Survived", "Pclass", "Sex", "Age", "Fare", "Embarked",
                   "Deck", "FamilySizeGroup", "TicketFrequency", "Title", "IsMarried",
                   "SurvivalRate", "SurvivalRateNA"]
ORDINAL = ["Pclass", "Age", "Fare"]
CATEGORICAL = ["Sex", "Deck", "Embarked", "Title", "FamilySizeGroup"]
PASSTHROUGH = ["TicketFrequency", "IsMarried", "SurvivalRate", "SurvivalRateNA"]
AGE_BINS, FARE_BINS = 10, 13


def _train(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "train")


class _CleanerParams(Params):
    fareScope = Param(Params._dummy(), "fareScope",
                      "rows the Fare medians are learned on: 'train' or 'all'", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(fareScope="train")


class PassengerCleaner(Estimator, _CleanerParams, StatefulStage):
    """Learn the cleaning statistics from a tagged train/test table.

    Age: exact train median per (Sex, Pclass).  Fare: exact median per
    (Pclass, SibSp, Parch) over train rows (or all rows).  Embarked: the most
    frequent port over all rows, ties to the smallest.
    """

    def __init__(self, fareScope: str = "train"):
        super().__init__()
        self._set(fareScope=fareScope)

    def _fit(self, rows: DataFrame) -> "PassengerCleanerModel":
        require_columns(rows, ["split", *TRAIN_COLUMNS])
        train = _train(rows)
        fare_rows = train if self.getOrDefault(self.fareScope) == "train" else rows
        model = PassengerCleanerModel()
        self._copyValues(model)
        model._age = materialize(group_statistic(train, ["Sex", "Pclass"], "Age", "median", "_age"))
        model._age_rows = model._age.count()
        model._fare = materialize(
            group_statistic(fare_rows, ["Pclass", "SibSp", "Parch"], "Fare", "median", "_fare")
        )
        model._fare_rows = model._fare.count()
        mode = column_mode(rows.select("Embarked"), "Embarked").first()
        model._mode = None if mode is None else mode["Embarked"]
        return model


class PassengerCleanerModel(Model, _CleanerParams, StatefulStage):
    _FRAMES = ("age_medians", "fare_medians")

    def __init__(self):
        super().__init__()
        self._age = self._fare = None
        self._age_rows = self._fare_rows = None
        self._mode = None

    def _get_state(self):
        return {"mode": self._mode, "age_rows": self._age_rows, "fare_rows": self._fare_rows}

    def _get_frames(self):
        return {"age_medians": self._age, "fare_medians": self._fare}

    def _set_state(self, state, frames):
        self._mode, self._fare_rows = state["mode"], state["fare_rows"]
        self._age_rows = state.get("age_rows")
        self._age, self._fare = frames["age_medians"], frames["fare_medians"]

    @property
    def embarked_mode(self):
        return self._mode

    def _transform(self, rows: DataFrame) -> DataFrame:
        out = attach(rows, self._age, ["Sex", "Pclass"], self._age_rows)
        out = attach(out, self._fare, ["Pclass", "SibSp", "Parch"], self._fare_rows)
        out = out.withColumns(
            {
                "Age": F.coalesce(F.col("Age"), F.col("_age")),
                "Fare": F.coalesce(F.col("Fare"), F.col("_fare")),
                "Embarked": F.coalesce(F.col("Embarked"), F.lit(self._mode)),
                "Deck": deck("Cabin"),
            }
        )
        return out.select(*[c for c in CLEAN_COLUMNS if c in out.columns])


class _FeatureParams(Params):
    titleGroups = Param(Params._dummy(), "titleGroups", "raw title -> title group (JSON object)",
                        TypeConverters.identity)
    repeatedEdges = Param(Params._dummy(), "repeatedEdges", "'error' or 'drop' when two bin edges are equal",
                          TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(repeatedEdges="error", titleGroups={v: k for k, vs in TITLE_GROUPS.items() for v in vs})


def merged_title(name: str | Column, groups: dict[str, str]) -> Column:
    """The raw title of a name, or the group that ``groups`` (a small, fixed table) puts it in."""
    by_label: dict[str, list[str]] = {}
    for raw, label in groups.items():
        by_label.setdefault(label, []).append(raw)
    return merge_values(raw_title(name), by_label)


class PooledFeatures(Estimator, _FeatureParams, StatefulStage):
    """Learn the pooled feature statistics from cleaned rows of both splits.

    Bin edges (Age 10, Fare 13) come from all rows and must be distinct, unless
    ``repeatedEdges`` is ``drop``;
    ticket counts span both splits; family and ticket rates follow the
    shared-group rule with the train prior as fallback.
    """

    def __init__(self, titleGroups: dict | None = None, repeatedEdges: str = "error"):
        super().__init__()
        self._set(repeatedEdges=repeatedEdges)
        if titleGroups is not None:
            self._set(titleGroups=titleGroups)

    def _fit(self, rows: DataFrame) -> "PooledFeaturesModel":
        require_columns(rows, CLEAN_COLUMNS)
        model = PooledFeaturesModel()
        self._copyValues(model)
        edges = quantile_edges(rows, {"Age": AGE_BINS, "Fare": FARE_BINS})
        for column in edges:
            if self.getOrDefault(self.repeatedEdges) == "drop":
                edges[column] = sorted(set(edges[column]))
            check_distinct_edges(column, edges[column])
        model._edges = edges
        families = rows.select("split", LABEL, surname("Name", ",").alias("Family"), household_size().alias("FamilySize"))
        fam = shared_group_rate_table(families, "Family", "FamilySize", LABEL).where("_rate is not null").select(
            "Family", F.col("_rate").alias("FamilySurvivalRate"))
        # one table per ticket (count and rate), so rows are joined on Ticket once
        tickets = shared_group_rate_table(rows, "Ticket", None, LABEL, count_out="TicketFrequency")
        model._tickets = materialize(tickets.withColumnRenamed("_rate", "TicketSurvivalRate"))
        model._family = materialize(fam)
        model._ticket_rows, model._family_rows = model._tickets.count(), model._family.count()
        prior = _train(rows).agg(F.avg(LABEL).alias("p")).first()["p"]
        model._prior = prior
        return model


class PooledFeaturesModel(Model, _FeatureParams, StatefulStage):
    _FRAMES = ("tickets", "family_rates")

    def __init__(self):
        super().__init__()
        self._edges: dict[str, list[float]] = {}
        self._tickets = self._family = None
        self._ticket_rows = self._family_rows = None
        self._prior = None

    def _get_state(self):
        return {"edges": self._edges, "prior": self._prior, "ticket_rows": self._ticket_rows,
                "family_rows": self._family_rows}

    def _get_frames(self):
        return {"tickets": self._tickets, "family_rates": self._family}

    def _set_state(self, state, frames):
        self._edges, self._prior = state["edges"], state["prior"]
        self._ticket_rows, self._family_rows = state["ticket_rows"], state["family_rows"]
        self._tickets, self._family = frames["tickets"], frames["family_rates"]

    @property
    def edges(self):
        return self._edges

    def _transform(self, rows: DataFrame) -> DataFrame:
        prior = F.lit(self._prior).cast("double")
        out = rows.withColumns(
            {
                "Family": surname("Name", ","),
                "FamilySize": household_size(),
                "IsMarried": equals_flag(raw_title("Name"), "Mrs"),
                "Title": merged_title("Name", self.getOrDefault(self.titleGroups)),
            }
        )
        out = attach(out, self._tickets, ["Ticket"], self._ticket_rows)
        out = attach(out, self._family, ["Family"], self._family_rows)
        fam_na = F.col("FamilySurvivalRate").isNotNull().cast("double")
        tkt_na = F.col("TicketSurvivalRate").isNotNull().cast("double")
        fam = F.coalesce(F.col("FamilySurvivalRate"), prior)
        tkt = F.coalesce(F.col("TicketSurvivalRate"), prior)
        out = out.withColumns(
            {
                "Age": pooled_bin("Age", self._edges["Age"]),
                "Fare": pooled_bin("Fare", self._edges["Fare"]),
                "FamilySizeGroup": case_bands("FamilySize"),
                "SurvivalRate": (fam + tkt) / 2,
                "SurvivalRateNA": (fam_na + tkt_na) / 2,
            }
        )
        return out.select(*FEATURE_COLUMNS)


# ----------------------------------------------------------------------------
# Encoding: ordinal codes, one-hots and scaling fitted on train rows only.
# ----------------------------------------------------------------------------

class _RouterParams(Params):
    keyCols = Param(Params._dummy(), "keyCols", "columns carried through untouched",
                    TypeConverters.toListString)
    leadCols = Param(Params._dummy(), "leadCols", "numeric features placed first",
                     TypeConverters.toListString)
    ordinalCols = Param(Params._dummy(), "ordinalCols", "ordinal-coded columns", TypeConverters.toListString)
    oneHotCols = Param(Params._dummy(), "oneHotCols", "one-hot columns", TypeConverters.toListString)
    passthroughCols = Param(Params._dummy(), "passthroughCols", "columns kept as they are",
                            TypeConverters.toListString)
    unseen = Param(Params._dummy(), "unseen", "'error' or 'null' for ordinal values not seen at fit", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(keyCols=[], leadCols=[], ordinalCols=[], oneHotCols=[], passthroughCols=[], unseen="error")


def slot(position: int) -> str:
    """Column name of a matrix feature by 1-based position.

    Feature names may differ only in case (``Title_Mr`` and ``Title_mr``) or
    hold dots, which Spark's name resolution cannot tell apart, so the wide
    matrix uses positional names and :meth:`ColumnRouterModel.feature_names`
    maps positions to names.
    """
    return f"f{position}"


class ColumnRouter(Estimator, _RouterParams, StatefulStage):
    """Apply encoders to column subsets side by side (not chained).

    Each encoder consumes its inputs; outputs keep plain names (no prefixes)
    in :meth:`ColumnRouterModel.feature_names`.  Key columns come first, then
    ordinal codes, one-hots and passthrough columns as ``f1..fK``; any other
    column is dropped.
    """

    def __init__(self, keyCols=None, ordinalCols=None, oneHotCols=None, passthroughCols=None,
                 leadCols=None, unseen="error"):
        super().__init__()
        self._set(unseen=unseen)
        for name, value in (("keyCols", keyCols), ("leadCols", leadCols), ("ordinalCols", ordinalCols),
                            ("oneHotCols", oneHotCols), ("passthroughCols", passthroughCols)):
            if value is not None:
                self._set(**{name: list(value)})

    def _fit(self, df: DataFrame) -> "ColumnRouterModel":
        g = self.getOrDefault
        require_columns(df, [*g(self.keyCols), *g(self.leadCols), *g(self.ordinalCols), *g(self.oneHotCols),
                             *g(self.passthroughCols)])
        model = ColumnRouterModel()
        self._copyValues(model)
        model._ordinal = OrdinalEncoder(inputCols=g(self.ordinalCols)).fit(df) if g(self.ordinalCols) else None
        model._onehot = OneHotEncoder(inputCols=g(self.oneHotCols)).fit(df) if g(self.oneHotCols) else None
        return model


class ColumnRouterModel(Model, _RouterParams, StatefulStage):
    def __init__(self):
        super().__init__()
        self._ordinal = None
        self._onehot = None

    def feature_names(self) -> list[str]:
        g = self.getOrDefault
        one_hot = self._onehot.feature_names() if self._onehot else []
        return [*g(self.leadCols), *g(self.ordinalCols), *one_hot, *g(self.passthroughCols)]

    def _get_state(self):
        return {
            "vocab": self._ordinal._vocab if self._ordinal else None,
            "levels": self._onehot._levels if self._onehot else None,
        }

    def _set_state(self, state, frames):
        g = self.getOrDefault
        if state.get("vocab") is not None:
            self._ordinal = _ordinal_model(g(self.ordinalCols), state["vocab"])
        if state.get("levels") is not None:
            self._onehot = _one_hot_model(g(self.oneHotCols), state["levels"])

    def _transform(self, df: DataFrame) -> DataFrame:
        g = self.getOrDefault
        cols = [F.col(c) for c in g(self.keyCols)]
        feats = [F.col(c).cast("double") for c in g(self.leadCols)]
        if self._ordinal:
            feats += [self._ordinal.code(c, F.col(c), g(self.unseen)) for c in g(self.ordinalCols)]
        if self._onehot:
            for c in g(self.oneHotCols):
                for lv in self._onehot.levels[c]:
                    hit = F.col(c).isNull() if lv is None else F.col(c).eqNullSafe(F.lit(lv))
                    feats.append(hit.cast("double"))
        feats += [F.col(c).cast("double") for c in g(self.passthroughCols)]
        cols += [f.alias(slot(i + 1)) for i, f in enumerate(feats)]
        return df.select(*cols)


def _ordinal_model(cols, vocab):
    m = OrdinalEncoderModel()
    m._set(inputCols=list(cols), outputCols=list(cols))
    m._vocab = vocab
    return m


def _one_hot_model(cols, levels):
    m = OneHotEncoderModel()
    m._set(inputCols=list(cols), outputCols=list(cols))
    m._levels = levels
    return m


class _ScaleAllParams(Params):
    excludeCols = Param(Params._dummy(), "excludeCols", "columns not scaled", TypeConverters.toListString)

    def __init__(self):
        super().__init__()
        self._setDefault(excludeCols=[])


class ScaleAll(Estimator, _ScaleAllParams, StatefulStage):
    """StandardScaler over every column except ``excludeCols`` (chosen at fit)."""

    def __init__(self, excludeCols=None):
        super().__init__()
        if excludeCols is not None:
            self._set(excludeCols=list(excludeCols))

    def _fit(self, df: DataFrame) -> "ScaleAllModel":
        skip = set(self.getOrDefault(self.excludeCols))
        cols = [c for c in df.columns if c not in skip]
        inner = StandardScaler(inputCols=cols).fit(df)
        model = ScaleAllModel()
        self._copyValues(model)
        model._columns, model._moments = cols, inner.moments
        return model


class ScaleAllModel(Model, _ScaleAllParams, StatefulStage):
    def __init__(self):
        super().__init__()
        self._columns: list[str] = []
        self._moments: dict[str, list] = {}

    @property
    def moments(self):
        return self._moments

    def _get_state(self):
        return {"columns": self._columns, "moments": self._moments}

    def _set_state(self, state, frames):
        self._columns, self._moments = state["columns"], state["moments"]

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = {}
        for c in self._columns:
            mean, sd = self._moments[c]
            scale = 1.0 if sd is None or sd == 0 else sd
            cols[c] = (F.col(c).cast("double") - F.lit(mean)) / F.lit(scale)
        return df.withColumns(cols)


ID_COLUMNS = ["split", KEY, LABEL]


def encoding_chain() -> Pipeline:
    """Ordinal + one-hot + passthrough routing, then scaling of every feature."""
    return Pipeline(stages=[
        ColumnRouter(keyCols=ID_COLUMNS, ordinalCols=ORDINAL, oneHotCols=CATEGORICAL,
                     passthroughCols=PASSTHROUGH),
        ScaleAll(excludeCols=ID_COLUMNS),
    ])


def feature_names(chain: PipelineModel) -> list[str]:
    return chain.stages[0].feature_names()


def to_long(wide: DataFrame, ids: list[str], features: list[str]) -> DataFrame:
    """Unpivot a positional wide matrix to ``ids..., position, feature, value``."""
    stacked = wide.select(
        *ids,
        F.explode(F.array(*[
            F.struct(F.lit(i + 1).alias("position"), F.lit(f).alias("feature"),
                     F.col(slot(i + 1)).cast("double").alias("value"))
            for i, f in enumerate(features)
        ])).alias("_f"),
    )
    return stacked.select(*ids, "_f.position", "_f.feature", "_f.value")


# ----------------------------------------------------------------------------
# Jobs
# ----------------------------------------------------------------------------

def load_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of both passenger tables, tagged by split.

    They are stored, so that the stages fitted on them neither read the raw tables
    nor remove copies again.
    """
    train, test = read_train(spark, data_dir), read_test(spark, data_dir)
    require_columns(train, TRAIN_COLUMNS)
    require_columns(test, TEST_COLUMNS)
    return materialize(tagged_union(train, test))


def title_groups(spark: SparkSession, data_dir: str) -> dict:
    """The Title rows of the category lookup as ``raw -> group`` (a fixed, small table)."""
    rows = read_category_groups(spark, data_dir).where(F.col("field") == "Title").collect()
    return {r["raw_value"]: r["group_value"] for r in rows}


def clean(rows: DataFrame, fare_scope: str = "train") -> tuple[DataFrame, PassengerCleanerModel]:
    model = PassengerCleaner(fareScope=fare_scope).fit(rows)
    return model.transform(rows), model


def prepare_data(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean-data command: tag and union, impute Age, Fare and Embarked, add Deck.

    Writes the cleaned table partitioned by split (readable whole, train only
    or test only); a rerun replaces the earlier output.  Returns the table
    read back from what was written.
    """
    cleaned, _ = clean(load_rows(spark, data_dir))
    out_dir = out_dir or run_dir(spark, "interim")
    sinks.write_by_split(cleaned, out_dir)
    return sinks.read_by_split(spark, out_dir).select(*CLEAN_COLUMNS)


def pooled_features(spark: SparkSession, data_dir: str):
    """Write the cleaned table, and derive the features from what was written.

    Returns the cleaned rows, the feature table and both fitted stages.
    """
    rows = load_rows(spark, data_dir)
    cleaned, cleaner = clean(rows)
    interim = run_dir(spark, "interim")
    sinks.write_by_split(cleaned, interim)
    cleaned = sinks.read_by_split(spark, interim).select(*CLEAN_COLUMNS)
    feats = PooledFeatures(titleGroups=title_groups(spark, data_dir)).fit(cleaned)
    return cleaned, feats.transform(cleaned), cleaner, feats


def create_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled feature table: bins, size band, ticket frequency, title, married
    flag and blended shared-group survival rates, one row per passenger."""
    return pooled_features(spark, data_dir)[1]


def encode_features(features: DataFrame) -> tuple[DataFrame, PipelineModel, list[str]]:
    """Fit the encoding chain on train rows; return the wide matrix of both splits."""
    feats = materialize(features)
    chain = encoding_chain().fit(_train(feats))
    return chain.transform(feats), chain, feature_names(chain)


def engineered_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> tuple[DataFrame, list[str]]:
    """Derive, encode and scale; write the processed train features, test features
    and train labels (each keyed by PassengerId) and the fitted chain.  Returns the
    wide matrix of both splits, one row per passenger, and the feature names."""
    _, features, _, _ = pooled_features(spark, data_dir)
    wide, chain, names = encode_features(features)
    out_dir = out_dir or run_dir(spark, "processed")
    sinks.write_processed(_numbered(to_long(wide, ID_COLUMNS, names)), wide, out_dir)
    chain.write().overwrite().save(f"{out_dir}/encoding_chain")
    return wide.withColumn("split", F.when(F.col(LABEL).isNotNull(), "train").otherwise("test")), names


def _numbered(long: DataFrame) -> DataFrame:
    return long.withColumn("position", F.col("position").cast("int"))


def engineer_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Engineer-features command: the long form of :func:`engineered_matrix`.

    Labels are taken along from the wide rows, so the long ones, many per passenger, are never shuffled."""
    wide, names = engineered_matrix(spark, data_dir, out_dir)
    return _numbered(to_long(wide, ID_COLUMNS, names))


# ----------------------------------------------------------------------------
# DuckDB statements of the three command jobs' results
# ----------------------------------------------------------------------------

def _sql():
    from .derived import DECK_SQL, RAW_TITLE_SQL
    from .profiles import DISTINCT_TEST, DISTINCT_TRAIN
    from .sqlparts import edges_sql

    prepare = f"""
WITH r AS (SELECT 'train' AS split, * FROM {DISTINCT_TRAIN}
           UNION ALL SELECT 'test', PassengerId, NULL::INTEGER, Pclass, Name, Sex, Age, SibSp, Parch, Ticket,
                            Fare, Cabin, Embarked FROM {DISTINCT_TEST}),
am AS (SELECT Sex, Pclass, median(Age) AS am FROM r
       WHERE split = 'train' AND Sex IS NOT NULL AND Pclass IS NOT NULL GROUP BY ALL),
fm AS (SELECT Pclass, SibSp, Parch, median(Fare) AS fm FROM r
       WHERE split = 'train' AND Pclass IS NOT NULL AND SibSp IS NOT NULL AND Parch IS NOT NULL GROUP BY ALL),
em AS (SELECT Embarked FROM r WHERE Embarked IS NOT NULL GROUP BY Embarked
       ORDER BY count(*) DESC, Embarked COLLATE "C" LIMIT 1)
SELECT split, PassengerId, Survived, Pclass, Name, Sex, coalesce(Age, am) AS Age, SibSp, Parch, Ticket,
       coalesce(Fare, fm) AS Fare, coalesce(Embarked, (SELECT Embarked FROM em)) AS Embarked, {DECK_SQL} AS Deck
FROM r LEFT JOIN am USING (Sex, Pclass) LEFT JOIN fm USING (Pclass, SibSp, Parch)"""

    features = f"""
WITH c AS ({prepare}),
{edges_sql('c', 'Age', AGE_BINS, 'ea')},
{edges_sql('c', 'Fare', FARE_BINS, 'ef')},
d AS (SELECT c.*, regexp_replace(split_part(Name, ',', 1), '[[:punct:]]', '', 'g') AS Family,
             SibSp + Parch + 1 AS FamilySize, {RAW_TITLE_SQL} AS RawTitle,
             count(Ticket) OVER (PARTITION BY Ticket) AS TicketFrequency FROM c),
p AS (SELECT avg(Survived) AS prior FROM d WHERE split = 'train'),
fam AS (SELECT Family, avg(Survived) FILTER (WHERE split = 'train') AS rate FROM d
        WHERE Family IS NOT NULL GROUP BY Family
        HAVING count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'test') > 0
           AND avg(FamilySize) FILTER (WHERE split = 'train') > 1),
tkt AS (SELECT Ticket, avg(Survived) FILTER (WHERE split = 'train') AS rate FROM d
        WHERE Ticket IS NOT NULL GROUP BY Ticket
        HAVING count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'test') > 0
           AND avg(TicketFrequency) FILTER (WHERE split = 'train') > 1),
tg AS (SELECT DISTINCT raw_value, group_value FROM category_groups WHERE field = 'Title')
SELECT d.split, d.PassengerId, d.Survived, d.Pclass, d.Sex,
       CASE WHEN d.Age IS NOT NULL THEN
         (SELECT count(*) FROM ea WHERE i BETWEEN 1 AND {AGE_BINS - 1} AND edge < d.Age)::INTEGER END AS Age,
       CASE WHEN d.Fare IS NOT NULL THEN
         (SELECT count(*) FROM ef WHERE i BETWEEN 1 AND {FARE_BINS - 1} AND edge < d.Fare)::INTEGER END AS Fare,
       d.Embarked, d.Deck,
       CASE WHEN FamilySize = 1 THEN 'Alone' WHEN FamilySize <= 4 THEN 'Small'
            WHEN FamilySize <= 6 THEN 'Medium' WHEN FamilySize > 6 THEN 'Large' END AS FamilySizeGroup,
       CASE WHEN d.Ticket IS NOT NULL THEN TicketFrequency END AS TicketFrequency,
       coalesce(tg.group_value, d.RawTitle) AS Title,
       coalesce(d.RawTitle = 'Mrs', false)::INTEGER AS IsMarried,
       (coalesce(fam.rate, p.prior) + coalesce(tkt.rate, p.prior)) / 2 AS SurvivalRate,
       ((fam.rate IS NOT NULL)::DOUBLE + (tkt.rate IS NOT NULL)::DOUBLE) / 2 AS SurvivalRateNA
FROM d LEFT JOIN fam USING (Family) LEFT JOIN tkt USING (Ticket) CROSS JOIN p
LEFT JOIN tg ON tg.raw_value = d.RawTitle"""

    ordinal = [f"""
SELECT split, PassengerId, Survived, {i + 1} AS grp, 0 AS sub, '{c}' AS feature,
       CASE WHEN {c} IS NOT NULL THEN (SELECT count(DISTINCT t.{c}) FROM f t
                                      WHERE t.split = 'train' AND t.{c} < f.{c})::DOUBLE END AS v
FROM f""" for i, c in enumerate(ORDINAL)]
    onehot = [f"""
SELECT f.split, f.PassengerId, f.Survived, {len(ORDINAL) + i + 1} AS grp,
       row_number() OVER (PARTITION BY f.PassengerId ORDER BY l.lv COLLATE "C" NULLS LAST) AS sub,
       '{c}_' || coalesce(l.lv, 'null') AS feature,
       CASE WHEN l.lv IS NULL THEN (f.{c} IS NULL)::DOUBLE ELSE coalesce(f.{c} = l.lv, false)::DOUBLE END AS v
FROM f CROSS JOIN (SELECT DISTINCT {c} AS lv FROM f WHERE split = 'train') l""" for i, c in enumerate(CATEGORICAL)]
    passthrough = [f"""
SELECT split, PassengerId, Survived, {len(ORDINAL) + len(CATEGORICAL) + i + 1} AS grp, 0 AS sub,
       '{c}' AS feature, {c}::DOUBLE AS v FROM f""" for i, c in enumerate(PASSTHROUGH)]
    engineer = f"""
WITH f AS ({features}),
lng AS ({' UNION ALL '.join(ordinal + onehot + passthrough)}),
pos AS (SELECT DISTINCT grp, sub, feature FROM lng),
num AS (SELECT grp, sub, feature, row_number() OVER (ORDER BY grp, sub) AS position FROM pos),
mom AS (SELECT feature, avg(v) AS m, stddev_pop(v) AS s FROM lng WHERE split = 'train' GROUP BY feature)
SELECT lng.split, lng.PassengerId, lng.Survived, num.position::INTEGER AS position, lng.feature,
       (lng.v - mom.m) / CASE WHEN mom.s = 0 THEN 1 ELSE mom.s END AS value
FROM lng JOIN num USING (grp, sub, feature) JOIN mom USING (feature)"""
    return prepare, features, engineer


PREPARE_DATA_SQL, CREATE_FEATURES_SQL, ENGINEER_FEATURES_SQL = _sql()
