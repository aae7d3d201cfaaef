"""Streams against the batch job, CSV exports and the table store."""

import csv
import glob
import os

import pyarrow.parquet as pq
import pytest

from signalmill.plans import cycle as C
from signalmill.plans import queries as Q
from signalmill.schemas import STORED_POSTS, STORED_PROFILES
from signalmill.sinks.tables import TableStore
from signalmill.sources.tables import TableFolder
from tests.conftest import data_root, rows_of


def _split(table_path, out_dir, parts):
    """Write a table's rows, in stored order, as ``parts`` files named in order."""
    tbl = pq.read_table(table_path)
    step = -(-tbl.num_rows // parts)
    os.makedirs(out_dir, exist_ok=True)
    names = []
    for i in range(parts):
        name = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(tbl.slice(i * step, step), name)
        names.append(name)
    return names


def test_table_roundtrip(spark, scratch_dir):
    data_dir = os.path.join(data_root(), "odd")
    got = Q.table_roundtrip(spark, data_dir, scratch_dir)
    assert rows_of(got) == rows_of(TableFolder(spark, data_dir).stored_posts())
    store = TableStore(spark, scratch_dir)
    assert rows_of(store.read(C.PROFILES_TABLE, STORED_PROFILES)) == rows_of(TableFolder(spark, data_dir).stored_profiles())
    # Creating tables that exist is not an error and changes nothing.
    assert store.create_if_absent(C.POSTS_TABLE, STORED_POSTS) is False
