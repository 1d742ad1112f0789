"""Export lines that arrive in any order end up as one batch over all of them would read them."""

from __future__ import annotations

import pytest
from tabprep.sources.tables import MANIFEST_LINES_SCHEMA
from tabprep.streaming.exports import ExportStore


def test_a_repeated_batch_and_a_late_header_add_nothing_wrong(spark, tmp_path):
    # lines made up for this test
    store = ExportStore(spark, str(tmp_path))
    body = spark.createDataFrame([(2, "new/train.csv", 2, "7,1,Ada"), (3, "new/train.csv", 3, "8,x,Bo")], MANIFEST_LINES_SCHEMA)
    head = spark.createDataFrame([(1, "new/train.csv", 1, "PassengerId,Survived,Name")], MANIFEST_LINES_SCHEMA)
    store.add(body, 0)
    assert store.passengers().count() == 0
    for batch in (1, 1):
        store.add(head, batch)
    store.add(body, 2)
    assert [(r["PassengerId"], r["Survived"], r["Name"]) for r in store.passengers().collect()] == [(7, 1, "Ada")]
    assert [tuple(r) for r in store.quarantine().collect()] == [("new/train.csv", 3, "8,x,Bo", "Survived is not an integer")]
