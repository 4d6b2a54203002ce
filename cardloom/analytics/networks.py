"""Graph analytics on cards linked by shared merchants, cardholders and addresses."""

from functools import reduce
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardloom.functions.measures import MONEY_TOTAL_TYPE
from cardloom.operators.projection import union_all
from cardloom.operators.totals import totals
from cardloom.runtime.scratch import materialize, persisted
from cardloom.runtime.sizing import get_shuffle_parallelism
from cardloom.scaling.components import connected_components
from cardloom.scaling.joins import SALT, HotKeys, join_skewed


def find_fraud_rings(transactions: DataFrame) -> DataFrame:
    """Assign each defrauded card to a ring, its connected component in the fraud graph.

    Cards are linked when they have fraudulent transactions at the same merchant.
    """
    frauds = _filter_valid_purchases(transactions).filter("is_fraud = 1")
    edges = materialize(
        totals(frauds, ["cc_num", F.col("merchant").alias("shared")], ["amt"])
    )
    # Count each merchant once, under its lowest card number; all its cards are in the same ring.
    merchants = edges.groupBy("shared").agg(F.min("cc_num").alias("cc_num"))
    cards = (
        union_all([edges.select("cc_num", "amt_sum"), merchants])
        .groupBy("cc_num")
        .agg(F.sum("amt_sum").alias("amt_sum"), F.count("shared").alias("merchants"))
    )
    return _with_component_aggregates(
        cards,
        edges,
        F.min("cc_num").alias("ring_id"),
        F.count("*").alias("ring_cards"),
        F.sum("merchants").alias("ring_merchants"),
        F.sum("amt_sum").cast(MONEY_TOTAL_TYPE).alias("ring_amt"),
    )


def find_households(transactions: DataFrame) -> DataFrame:
    """Assign each card to a household of cards transitively linked by cardholder or address."""

    def normalise(column: str) -> Column:
        text = F.translate(F.trim(column), ascii_uppercase, ascii_lowercase)
        return F.nullif(text, F.lit(""))

    def build_match_key(*parts: Column) -> Column:
        return F.when(reduce(and_, map(F.isnotnull, parts)), F.array(*parts))

    cardholders = materialize(
        totals(
            transactions.filter("cc_num IS NOT NULL"),
            ["cc_num", "first", "last", "dob", "street", "zip"],
            ["is_fraud"],
        )
    )
    person_key = build_match_key(
        normalise("first"), normalise("last"), F.col("dob").cast("string")
    )
    address_key = build_match_key(normalise("street"), normalise("zip"))
    edges = cardholders.select(
        "cc_num", F.explode(F.array(person_key, address_key)).alias("shared")
    )
    cards = cardholders.groupBy("cc_num").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("is_fraud_sum").alias("is_fraud_sum"),
    )
    return _with_component_aggregates(
        cards,
        materialize(edges.filter("shared IS NOT NULL").distinct()),
        F.min("cc_num").alias("household_id"),
        F.count("*").alias("household_cards"),
        F.sum("row_count").alias("household_transactions"),
        F.sum("is_fraud_sum").alias("household_fraud_count"),
    )


def propagate_risk(
    transactions: DataFrame, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Run personalised PageRank seeded with defrauded cards; return (kind, name, risk) per node.

    The risk after n steps is a weighted sum of the random-walk distributions at steps 0 to n. The
    graph is bipartite (cards and merchants), so each step needs edges in only one direction. Both
    edge sets stay partitioned and cached across iterations.
    """
    edges = materialize(
        _filter_valid_purchases(transactions)
        .groupBy(F.col("cc_num").alias("card"), "merchant")
        .agg(F.expr("bool_or(is_fraud = 1) AS defrauded"))
    )
    seeds = edges.filter("defrauded").select("card").distinct()
    distributions = [
        materialize(seeds.withColumn("share", 1 / seeds.agg(F.count("*")).scalar()))
    ]

    hot_cards = HotKeys.find(edges, ["card"])
    hot_merchants = HotKeys.find(edges, ["merchant"])
    with (
        persisted(_partition_outgoing_edges(edges, hot_cards)) as card_edges,
        persisted(_partition_outgoing_edges(edges, hot_merchants)) as merchant_edges,
    ):
        directions = [
            (card_edges, hot_cards, "merchant"),
            (merchant_edges, hot_merchants, "card"),
        ]
        for step in range(steps):
            out_edges, hot_keys, target = directions[step % 2]
            contributions = out_edges.join(
                hot_keys.replicate(distributions[-1]), [*hot_keys.keys, SALT]
            )
            distribution = contributions.groupBy(target).agg(
                F.expr("sum(share / degree) AS share")
            )
            distributions.append(materialize(distribution))

    weights = [(1 - damping) * damping**step for step in range(steps)] + [
        damping**steps
    ]
    scores = [
        _as_nodes(df, F.col("share") * weight)
        for df, weight in zip(distributions, weights)
    ]
    zero_scores = [
        _as_nodes(edges.select(node_type), F.lit(0.0))
        for node_type in ("card", "merchant")
    ]
    return (
        union_all(scores + zero_scores)
        .groupBy("kind", "name")
        .agg(F.sum("risk").alias("risk"))
    )


def _filter_valid_purchases(transactions: DataFrame) -> DataFrame:
    return transactions.filter("cc_num IS NOT NULL AND merchant <> ''")


def _partition_outgoing_edges(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Partition edges by source node and salt, and add the source node's `degree`."""
    degrees = edges.groupBy(*hot_keys.keys).agg(F.count("*").alias("degree"))
    join_keys = [*hot_keys.keys, SALT]
    salted = hot_keys.spread(edges.select("card", "merchant"))
    partitioned = salted.repartition(
        get_shuffle_parallelism(edges.sparkSession), *join_keys
    )
    return partitioned.join(hot_keys.replicate(degrees), join_keys)


def _as_nodes(df: DataFrame, risk: Column) -> DataFrame:
    node_type = df.columns[0]
    return df.select(
        F.lit(node_type).alias("kind"),
        F.col(node_type).cast("string").alias("name"),
        risk.alias("risk"),
    )


def _with_component_aggregates(
    cards: DataFrame, edges: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return each card with `aggregates` over its connected component. `edges` must be distinct."""
    labels = connected_components(edges.selectExpr("cc_num AS node", "shared"))
    members = materialize(
        cards.join(
            labels.withColumnRenamed("node", "cc_num"), "cc_num", "left"
        ).withColumn("component", F.coalesce("component", "cc_num"))
    )
    component_stats = members.groupBy("component").agg(*aggregates)
    joined = join_skewed(
        members.select("cc_num", "component"), component_stats, ["component"]
    )
    return joined.drop("component")
