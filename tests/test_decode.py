from datetime import datetime

from swipeguard.sources.messages import decode_payments, rejected_messages, with_decoded_fields

# Made-up point-of-sale messages.
MESSAGES = [
    (1, '{"card_id": 4000000000000002, "member_id": "000000000000002", "amount": 42.5, '
        '"postcode": "00992", "pos_id": 17, "transaction_dt": "21-01-2024 13:05:09"}', "ok"),
    (2, '{"transaction_dt":"21-01-2024 13:05:09","pos_id":"0017","amount":"12.5","card_id":"0400",'
        '"note":{"x":[1,2]}}', "ok"),
    (3, "{oops", "not_object"),
    (4, "[1]", "not_object"),
    (5, "", "not_object"),
    (6, '{"card_id": "", "pos_id": "1", "amount": 1, "transaction_dt": "21-01-2024 13:05:09"}', "no_card"),
    (7, '{"card_id": "1", "amount": 1, "transaction_dt": "21-01-2024 13:05:09"}', "no_terminal"),
    (8, '{"card_id": "1", "pos_id": "1", "amount": "abc", "transaction_dt": "21-01-2024 13:05:09"}', "bad_amount"),
    (9, '{"card_id": "1", "pos_id": "1", "amount": "NaN", "transaction_dt": "21-01-2024 13:05:09"}', "bad_amount"),
    (10, '{"card_id": "1", "pos_id": "1", "transaction_dt": "21-01-2024 13:05:09"}', "bad_amount"),
    (11, '{"card_id": "1", "pos_id": "1", "amount": 5, "transaction_dt": "31-02-2018 10:00:00"}', "bad_time"),
    (12, '{"card_id": "1", "pos_id": "1", "amount": 5, "transaction_dt": "2024-01-21 10:00:00"}', "bad_time"),
    (13, "null", "not_object"),
    (14, "{'card_id': '1', 'pos_id': '1', 'amount': 5, 'transaction_dt': '21-01-2024 13:05:09'}", "not_object"),
    (15, '{"card_id": "1", "pos_id": "1", "amount": 5, "transaction_dt": "21-01-2024 13:05:09"} junk', "not_object"),
    (16, '{"card_id": "1", "pos_id": "1", "amount": 5, "transaction_dt": "21-01-2024 13:05:09"}, {}', "not_object"),
]


def _frame(spark):
    rows = [(s, datetime(2024, 1, 21, 13, 6), v) for s, v, _ in MESSAGES]
    return spark.createDataFrame(rows, "seq long, received_at timestamp, value string")


def test_error_classes(spark):
    got = {r["seq"]: r["error_class"] for r in with_decoded_fields(_frame(spark)).collect()}
    assert got == {s: c for s, _, c in MESSAGES}


def test_payments_keep_text_and_type_values(spark):
    rows = {r["seq"]: r for r in decode_payments(_frame(spark)).collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["card_id"] == "4000000000000002" and rows[1]["pos_id"] == "17"
    assert rows[1]["amount"] == 42.5 and rows[1]["postcode"] == "00992"
    assert rows[1]["transaction_ts"] == datetime(2024, 1, 21, 13, 5, 9)
    assert rows[2]["card_id"] == "0400" and rows[2]["amount"] == 12.5 and rows[2]["postcode"] is None


def test_rejects_and_payments_partition_the_messages(spark):
    df = _frame(spark)
    good = {r["seq"] for r in decode_payments(df).collect()}
    bad = {r["seq"]: r for r in rejected_messages(df).collect()}
    assert good.isdisjoint(bad) and good | set(bad) == {s for s, _, _ in MESSAGES}
    assert bad[3]["value"] == "{oops" and bad[3]["error"]
