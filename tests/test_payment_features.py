from __future__ import annotations

import random
from datetime import datetime, timedelta

import duckdb
import pytest

from swipeguard.plans.ledger import ledger_from_history
from swipeguard.plans.payment_features import  features_before_payment

LEDGER = "row_key string, card_id string, pos_id string, transaction_ts timestamp, amount double, postcode string, status string"


def test_later_payments_change_nothing(spark):
    start = datetime(2024, 1, 1)
    rows = [(f"k{h}", "a", "x", start + timedelta(hours=h), 1.0, "p", "FRAUD") for h in range(30)]
    full = {r["row_key"]: r for r in features_before_payment(spark.createDataFrame(rows, LEDGER)).collect()}
    early = features_before_payment(spark.createDataFrame(rows[:12], LEDGER)).collect()
    assert len(early) == 12 and all(full[r["row_key"]] == r for r in early)
    assert full["k0"]["amount_30d"] == 0 and full["k0"]["mean_amount"] is None and full["k0"]["new_terminal"]
