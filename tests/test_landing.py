from __future__ import annotations

from datetime import datetime

from swipeguard.plans.landing import load_landed_files
from swipeguard.sources.landed import read_landed_in_order

HEADER = "card_id,member_id,amount,postcode,pos_id,transaction_dt,status\n"


def write(folder, files: dict[str, str]) -> None:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text(text)


def test_fields_and_order_of_landed_lines(spark, tmp_path):
    write(tmp_path, {"t/b.txt": 'a,b\n"x", y ,more\n', "t/a.txt": "a,b\n\\N,\nonly\n"})
    rows = read_landed_in_order(spark, str(tmp_path / "t"), ["a", "b"], header=True).orderBy("line_no").collect()
    assert [tuple(r)[1:] for r in rows] == [(None, ""), ("only", None), ('"x"', " y ")]


def test_order_holds_across_splits(spark, tmp_path):
    write(tmp_path, {"t/a.txt": "n\n" + "".join(f"{k}\n" for k in range(3000))})
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = read_landed_in_order(spark, str(tmp_path / "t"), ["n"], header=True).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert sorted((r["line_no"], r["n"]) for r in rows) == [(k + 2, str(k)) for k in range(3000)]


def test_profiles_from_landed_files(spark, tmp_path):
    """Made-up rows: the second line rewrites the first, the third has a stray comma."""
    write(tmp_path, {
        "card_history": HEADER
        + "c1,m1,10,111,p1,01-02-2018 10:00:00,GENUINE\n"
        + "c1,m1,30,222,p1,01-02-2018 10:00:00,GENUINE\n"
        + "c1,m1,1,234.50,333,p1,02-02-2018 10:00:00,GENUINE\n",
        "card_members": "c1,m1,2012-01-01,05/13,Here,\\N\n",
        "member_scores": "m1,339\nm2,\\N\n",
        "postcode_geo": "111,1.5,2.5,Town,State,1\n111,3.5,2.5,Town,State,1\n222,north,2,Town,State,2\n",
    })
    expected = [("c1", "05/13", datetime(2018, 2, 1, 10), "m1", "2012-01-01", "Here", None, 30.0, "222", 339)]
    for run in ("one", "two"):
        profiles = load_landed_files(spark, str(tmp_path), str(tmp_path / run))
        assert [tuple(r) for r in profiles.collect()] == expected
    catalog = "spark_catalog.default"
    assert [r["lat"] for r in spark.table(f"{catalog}.postcodes").collect()] == [3.5]
    assert spark.table(f"{catalog}.card_transactions").count() == 1
    names = [t.name for t in spark.catalog.listTables() if not t.isTemporary]
    loaded = {"card_transactions", "card_member", "member_score", "postcodes", "look_up_table"}
    assert loaded <= set(names) and len(names) == len(set(names))
