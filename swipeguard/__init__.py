"""swipeguard: card-payment screening on Spark.

Builds a risk profile for every card from its payment history (a spending
limit from its ten latest genuine amounts, the holder's credit score and the
card's last trusted place and time) and labels each new point-of-sale payment
GENUINE or FRAUD with three rules: low credit score, amount over the limit and
impossible travel.  Everything runs as DataFrame / Spark SQL plans, in batch
or as a Structured Streaming query with per-card state in Spark's state store.

Layout:
  sources/    readers and writers for the history export, member tables,
              postcode file, message stream and table snapshots
  functions/  column expressions: text parsing, time normalisation, keys,
              great-circle distance and travel speed
  operators/  reusable DataFrame operators: latest-per-key, recency ranking,
              spending limits, lookups, rules and the per-card screening fold
  plans/      end-to-end jobs and reports over a folder of tables
  streaming/  streaming screening and live monitors
"""

__version__ = "0.1.0"


def _ship_with_closures() -> None:
    """Serialise this package's functions by value inside Python UDFs.

    Executors then run the fold and streaming state functions without the
    package being installed on them.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_closures()
