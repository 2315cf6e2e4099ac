"""Track rate corrections per date and currency pair as an SCD Type 2 history."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lag

from ratehouse.ingest.inserts import SEND_ORDER, filter_valid_inserts
from ratehouse.operators.groups import Groups
from ratehouse.schemas import PAIR_KEY, RATE_KEY, RATES
from ratehouse.sources.tables import Table

RATE_HISTORY = Table(
    "rate_history",
    {
        **{name: RATES[name] for name in RATE_KEY},
        "version": "int",
        "rate": "double",
        "valid_from": "timestamp_ntz",
        "valid_to": "timestamp_ntz",
    },
    required=[*RATES, "version", "valid_from"],
    dated_by="date",
    clustered_by=PAIR_KEY,
)


def build_rate_history(inserts: DataFrame) -> DataFrame:
    """Return one row per rate version, starting a new version whenever an insert changes the rate.

    A duplicate delivery sorts next to the original, so it never creates a version.
    """
    valid_inserts = filter_valid_inserts(inserts).select(*SEND_ORDER, *RATES)
    groups = Groups(valid_inserts, RATE_KEY)
    with_previous = groups.with_trailing(
        valid_inserts, SEND_ORDER, 1, previous_rate=lag("rate").over
    )
    changes = groups.settled(
        with_previous.filter(~col("rate").eqNullSafe(col("previous_rate")))
    )
    versions = groups.with_number(changes, SEND_ORDER, "version").select(
        *RATE_KEY,
        col("version").cast("int"),
        "rate",
        col("sent_at").alias("valid_from")
    )
    return groups.with_trailing(
        groups.settled(versions), [desc("version")], 1, valid_to=lag("valid_from").over
    )
