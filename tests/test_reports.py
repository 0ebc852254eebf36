"""Reports against their SQL, and late-delivery risk against what really happened."""

import os

import pytest
from starmart.plans import pipeline
from starmart.plans.pipeline import Warehouse
from starmart.plans.warehouse import build_warehouse


def test_backfill_derives_only_orders_with_lost_records(spark, small_dir, monkeypatch):
    derived, replace = [], Warehouse.replace_orders
    monkeypatch.setattr(Warehouse, "replace_orders", lambda self, lines, orders: (
        derived.append(lines.count()), replace(self, lines, orders))[1])
    stored = sum(r.lines_after for r in pipeline.backfill_lost_rows(spark, small_dir).collect())
    assert len(derived) == 1 and 0 < derived[0] < stored / 2
