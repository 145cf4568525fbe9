"""Graph analytics over transfers between accounts."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from payloom.analytics.selections import completed
from payloom.functions.amounts import exact_sum
from payloom.functions.text import is_non_empty
from payloom.functions.times import utc_date
from payloom.operators.components import connected_components
from payloom.operators.pagerank import pagerank
from payloom.operators.projection import union_all
from payloom.operators.salting import with_group_totals
from payloom.schema import HOME_CURRENCY
from payloom.workspace import materialize, materialize_with_metrics, release

_BALANCE_TYPE = "decimal(38,4)"


def get_completed_transfers(events: DataFrame) -> DataFrame:
    """Return completed transfers that have both account ids, renamed to ``sender`` and ``receiver``."""
    transfers = completed(events).filter(F.col("payment_type") == "transfer")
    renamed = transfers.withColumnsRenamed(
        {"customer_id": "sender", "counterparty_id": "receiver"}
    )
    return renamed.filter(is_non_empty("sender") & is_non_empty("receiver"))


def _get_non_self_transfers(events: DataFrame) -> DataFrame:
    return get_completed_transfers(events).filter(F.col("sender") != F.col("receiver"))


def compute_net_flows(events: DataFrame) -> DataFrame:
    """Compute daily outflow, inflow and running net position per account and currency."""
    transfer_legs = get_completed_transfers(events).select(
        F.posexplode(F.array("sender", "receiver")).alias("side", "account_id"),
        "currency",
        utc_date("event_timestamp").alias("flow_date"),
        "amount",
    )
    sent, received = (
        exact_sum(F.when(F.col("side") == side, F.col("amount"))) for side in (0, 1)
    )
    daily = transfer_legs.groupBy("account_id", "currency", "flow_date").agg(
        sent.alias("sent"), received.alias("received")
    )
    cumulative_window = Window.partitionBy("account_id", "currency").orderBy(
        "flow_date"
    )
    return daily.select(
        "account_id",
        "currency",
        "flow_date",
        F.col("sent").cast(_BALANCE_TYPE).alias("sent_amount"),
        F.col("received").cast(_BALANCE_TYPE).alias("received_amount"),
        F.sum(F.col("received") - F.col("sent"))
        .over(cumulative_window)
        .cast(_BALANCE_TYPE)
        .alias("running_net"),
    )


def find_account_components(events: DataFrame) -> DataFrame:
    """Find the connected components of the transfer graph, each identified by its smallest account id."""
    labels = connected_components(
        _get_non_self_transfers(events).select("sender", "receiver")
    )
    members = with_group_totals(
        labels,
        ["component"],
        spread_by=["node"],
        component_id=F.min("node"),
        component_size=F.count("*"),
    )
    return members.select(
        F.col("node").alias("account_id"), "component_id", "component_size"
    )


def compute_account_pagerank(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute PageRank over unweighted sender-to-receiver edges, ignoring transfer counts and amounts."""
    edges = _get_non_self_transfers(events).select("sender", "receiver")
    return pagerank(edges, iterations).withColumnRenamed("node", "account_id")


def trace_funds(
    events: DataFrame,
    min_amount: Decimal = Decimal(5000),
    currency: str = HOME_CURRENCY,
    max_hops: int = 6,
) -> DataFrame:
    """Find accounts reachable from large transfers along paths with strictly increasing timestamps.

    Paths are never enumerated because their number grows exponentially. The earliest arrival at an account
    allows every outgoing transfer that a later arrival would, so each hop's frontier holds one timestamp
    per account, and only for accounts that are newly reached or whose earliest arrival time improved.
    """
    is_large = (F.col("amount") >= min_amount) & (F.col("currency") == currency)
    transfers = materialize(
        _get_non_self_transfers(events).select(
            "sender", "receiver", "event_timestamp", is_large.alias("is_large")
        ),
        "transfers",
    )
    active_edges = transfers.filter("is_large")
    frontiers = []
    for hop in range(1, max_hops + 1):
        arrivals = active_edges.groupBy(F.col("receiver").alias("account_id")).agg(
            F.min("event_timestamp").alias("at")
        )
        if frontiers:
            visited = (
                union_all(frontiers)
                .groupBy("account_id")
                .agg(F.min("at").alias("known_at"))
            )
            arrivals = arrivals.join(visited, "account_id", "left").filter(
                "known_at is null or at < known_at"
            )
        frontier, metrics = materialize_with_metrics(
            arrivals.select("account_id", "at"), "hop", count=F.count("*")
        )
        frontiers.append(frontier.withColumn("hop", F.lit(hop)))
        if not metrics["count"]:
            break
        active_edges = transfers.join(
            frontier.toDF("sender", "funded_at"), "sender"
        ).filter("event_timestamp > funded_at")
    release(transfers)
    by_account = union_all(frontiers).groupBy("account_id")
    return by_account.agg(
        F.min("hop").alias("min_hops"), F.min("at").alias("first_reached_at")
    )
