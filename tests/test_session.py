"""Shuffles are cut to suit the size of the tables."""

from __future__ import annotations

import os

from shopledger import session
from shopledger.sources.tables import load_shop, unique_lines
from tests.conftest import data_dir


def test_partitions_grow_with_the_order_lines(spark, monkeypatch):
    own = spark.newSession()  # settings made here stay here
    own.conf.set("spark.sql.shuffle.partitions", "4")
    monkeypatch.setattr(session, "ROWS_PER_TASK", 500)
    items = load_shop(own, os.path.join(data_dir(), "sf0.001")).items
    wanted = -(-items.count() // 500)
    own.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1")
    own.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1")
    assert unique_lines(items).rdd.getNumPartitions() == wanted > 4

    session.cut_shuffles_for(own, 1)
    assert own.conf.get(session.FIRST_CUT) == str(wanted)


def test_merged_partitions_stay_small_where_there_are_enough(spark):
    own = spark.newSession()
    own.conf.set("spark.sql.shuffle.partitions", "200")
    own.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    session.cut_shuffles_for(own, 199 * session.ROWS_PER_TASK)
    assert own.conf.get(session.FIRST_CUT, None) is None
    assert own.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "4m"
    assert own.conf.get("spark.sql.files.maxPartitionBytes") == "1m"
