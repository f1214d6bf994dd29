"""Shared fixtures: one local Spark session, the test tables folder, and a raw-line builder."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from orderlens.sources.raw import EXPORT_FIELDS, RAW_SCHEMA, text_nulls_as_empty


@pytest.fixture(scope="session")
def spark():
    work = tempfile.mkdtemp(prefix="orderlens-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("orderlens-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", f"{work}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{work}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    return os.path.join(data_root, "odd")


def make_raw(spark, rows):
    """Raw lines from dicts of export fields; missing fields are empty, source order follows the list.

    Each dict may carry ``batch_id`` and ``line_no``; by default all lines are in batch 1, numbered
    from 1 in list order.
    """
    data = []
    for i, r in enumerate(rows, start=1):
        data.append(
            tuple(r.get(f, "") for f in EXPORT_FIELDS) + (r.get("batch_id", 1), r.get("line_no", i))
        )
    return text_nulls_as_empty(spark.createDataFrame(data, RAW_SCHEMA))


def good_line(**over):
    """A line that needs no repair; keyword arguments replace fields."""
    base = {
        "id": "1",
        "customer_name": "Ann Lee",
        "order_id": "ORD-1",
        "order_date": "2024-03-05",
        "product": "Lamp",
        "category": "Home",
        "quantity": "2",
        "price": "5.00",
        "payment_method": "PayPal",
        "status": "Delivered",
        "total": "10.00",
    }
    base.update(over)
    return base
