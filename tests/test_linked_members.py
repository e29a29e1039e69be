from __future__ import annotations

from swipeguard.plans.linked_members import linked_groups

CONTACTS = "member_id string, kind string, value string"
LEDGER = "member_id string, status string"


def groups(spark, contacts, ledger=()):
    found = linked_groups(spark.createDataFrame(contacts, CONTACTS), spark.createDataFrame(list(ledger), LEDGER))
    return {r["member_id"]: tuple(r)[1:] for r in found.collect()}


# Phone numbers and addresses here are made up for the tests.
def test_long_chain_is_one_group(spark):
    chain = [(f"m{k + step:03}", "phone", f"555-{k}") for k in range(60) for step in (0, 1)]
    assert groups(spark, chain) == {f"m{k:03}": ("m000", 61, 0, None) for k in range(61)}


def test_layout_of_contacts_does_not_matter_but_kind_does(spark):
    contacts = [
        ("a", "phone", "(01) 23"), ("b", "phone", "0123"), ("b", "phone", "0123"),
        ("c", "email", " X@Example.org"), ("d", "email", "x@example.org "), ("e", "phone", "x@example.org"),
        ("f", "email", "0123"), ("g", "phone", "n/a"), ("h", "phone", "-"), ("i", "phone", None), ("j", "phone", None),
        ("k", "Phone", "0123"), (None, "phone", "0123"), ("l", None, "0123"),
    ]
    ledger = [("a", "FRAUD"), ("b", "GENUINE"), ("b", "GENUINE"), ("b", "genuine"), ("a", None), ("z", "FRAUD")]
    assert groups(spark, contacts, ledger) == {
        "a": ("a", 2, 3, 1 / 3), "b": ("a", 2, 3, 1 / 3), "c": ("c", 2, 0, None), "d": ("c", 2, 0, None),
    }


def test_no_contacts(spark):
    assert groups(spark, []) == {}
