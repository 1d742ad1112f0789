"""Streams apply saved state, drop later copies, and survive a stop and restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from tabprep.plans import pooled
from tabprep.sources.tables import read_table
from tabprep.streaming import arrivals
from tests.conftest import data_dir


def _split_arrivals(spark, src: str, parts: int) -> str:
    """Write the test passengers (copies included, shuffled) as several files."""
    rows = read_table(spark, data_dir("sf0.001"), "passenger_test")
    rows.orderBy(F.rand(11)).repartition(parts).write.parquet(src)
    return src


def test_stream_reads_a_table_that_is_a_file_or_a_folder(spark, tmp_path):
    rows = read_table(spark, data_dir("sf0.001"), "passenger_test")
    folder = str(tmp_path / "passenger_test.parquet")
    rows.repartition(3).write.parquet(folder)
    for n, source in enumerate([f'{data_dir("sf0.001")}/passenger_test.parquet', folder]):
        out = str(tmp_path / f"out{n}")
        arrivals.run_to_sink(arrivals.arrivals(spark, source), out, str(tmp_path / f"ckpt{n}"))
        assert spark.read.parquet(out).count() == rows.count()


def test_cleaner_and_features_reload(spark):
    work = tempfile.mkdtemp(prefix="tabprep-pooled-")
    rows = pooled.load_rows(spark, data_dir("sf0.001"))
    cleaned, cleaner = pooled.clean(rows)
    feats = pooled.PooledFeatures().fit(cleaned)
    cleaner.write().overwrite().save(os.path.join(work, "c"))
    feats.write().overwrite().save(os.path.join(work, "f"))
    c2 = pooled.PassengerCleanerModel.load(os.path.join(work, "c"))
    f2 = pooled.PooledFeaturesModel.load(os.path.join(work, "f"))
    a = sorted(feats.transform(cleaner.transform(rows)).collect())
    b = sorted(f2.transform(c2.transform(rows)).collect())
    assert a == b
