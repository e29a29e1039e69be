import math

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from swipeguard.plans import classifier
from swipeguard.plans.ledger import build_ledger, history
from swipeguard.plans.screening import payments_of
from swipeguard.sources.postcodes import load_postcodes
from swipeguard.sources.tables import Tables


def test_later_history_and_payments_are_scored_and_fraud_ranks_high(spark, data_root, tmp_path):
    folder, path = f"{data_root}/sf0.1", str(tmp_path / "model")
    scored = classifier.fraud_classifier_train(spark, folder, path).persist()
    assert scored.columns == ["source", "seq", "card_id", "label", "p_fraud"]
    assert scored.where("p_fraud is null or not p_fraud between 0 and 1").isEmpty()

    tables = Tables(spark, folder)
    ledger = build_ledger(history(tables))
    later = ledger.where("status in ('GENUINE', 'FRAUD') and transaction_ts >= '2024-01-01'")
    held = scored.where("source = 'history'")
    assert held.select("seq", "label").exceptAll(later.select("seq", "status")).isEmpty()
    assert held.count() == later.count() >= 5000
    payments = scored.where("source = 'stream' and label is null")
    assert payments.count() == payments_of(spark, folder).count()

    top = held.orderBy(F.desc("p_fraud"), "seq").limit(math.ceil(held.count() / 100))
    share = F.avg((F.col("label") == "FRAUD").cast("int"))
    assert top.agg(share).first()[0] >= 5 * held.agg(share).first()[0]

    # The saved model gives the same scores.
    rows = classifier.labelled_features(ledger, tables.member_scores, load_postcodes(tables.postcode_geo))
    again = classifier.with_fraud_probability(PipelineModel.load(path), rows.where("seq % 500 = 0"))
    both = again.select("seq", F.col("p_fraud").alias("again")).join(held, "seq")
    assert both.count() > 10 and both.where("abs(again - p_fraud) > 1e-9").isEmpty()
