"""Learn whether a symbol's mid price will be higher some seconds later, from its order book and trades.

What is known at a quote are the spread, the price's recent moves and who has been
trading, all from before it.  A logistic regression turns that into a probability.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickmetrics.functions.timefns import to_micros
from tickmetrics.operators.execution import CHUNK_US
from tickmetrics.operators.market import SIDE_BUY
from tickmetrics.operators.sequence import latest_before, ordered_neighbours

#: Seconds back from a quote to the mid prices and trades that it is compared with.
LOOK_BACKS = (5, 30, 120)


def quote_features(spreads: DataFrame, trades: DataFrame) -> DataFrame:
    """Per two-sided quote: ``symbol, at, mid`` and features that use nothing later than it.

    ``spreads`` has one row per snapshot, and ``trades`` one per trade.
    """
    quotes = spreads.filter("best_bid is not null and best_ask is not null").select(
        "symbol", F.unix_micros("timestamp").alias("at"), ((F.col("best_bid") + F.col("best_ask")).cast("double") / 2).alias("mid"),
        F.col("spread").cast("double").alias("spread"),
    )
    flow = trades.filter("quantity is not null").groupBy("symbol", F.unix_micros("timestamp").alias("at")).agg(
        F.sum(F.when(F.col("side") == SIDE_BUY, F.col("quantity")).otherwise(-F.col("quantity"))).cast("double").alias("signed"),
        F.sum("quantity").cast("double").alias("volume"),
    )
    flow = ordered_neighbours(flow, ["symbol"], ["at"], F.floor(F.col("at") / F.lit(CHUNK_US)), running_sums=["signed", "volume"]).select(
        "symbol", "at", "cum_signed", "cum_volume"
    )
    # A look at each earlier time, then all looks of a quote side by side.
    back = F.explode(F.array(*[F.lit(s) for s in (0, *LOOK_BACKS)])).alias("back")
    looks = quotes.select("symbol", F.col("at").alias("quote_at"), back).withColumn("at", F.col("quote_at") - F.col("back") * F.lit(1_000_000).cast("long"))
    prices = latest_before(looks, quotes.select("symbol", "at", "mid"), ["symbol"], "at", CHUNK_US).select("symbol", "at", "quote_at", "back", F.col("fact.mid").alias("mid"))
    seen = latest_before(prices, flow, ["symbol"], "at", CHUNK_US)

    def of(seconds: int, column: str) -> Column:
        return F.max(F.when(F.col("back") == seconds, F.col(column)))

    beside = seen.groupBy("symbol", F.col("quote_at").alias("at")).agg(*[
        of(s, column).alias(f"{name}_{s}") for s in (0, *LOOK_BACKS) for name, column in (("mid", "mid"), ("signed", "fact.cum_signed"), ("volume", "fact.cum_volume"))
    ])
    moves = [F.coalesce(F.try_divide(F.col("mid_0"), F.col(f"mid_{s}")) - 1, F.lit(0.0)).alias(f"move_{s}") for s in LOOK_BACKS]
    flows = [
        F.coalesce(F.try_divide(F.col("signed_0") - F.coalesce(f"signed_{s}", F.lit(0.0)), F.col("volume_0") - F.coalesce(f"volume_{s}", F.lit(0.0))), F.lit(0.0)).alias(f"flow_{s}")
        for s in LOOK_BACKS
    ]
    return quotes.join(beside.select("symbol", "at", *moves, *flows), ["symbol", "at"]).withColumn("spread", F.coalesce(F.try_divide("spread", "mid"), F.lit(0.0)))


def with_outcome(quotes: DataFrame, horizon="10s") -> DataFrame:
    """Quotes whose symbol still has quotes at the horizon, with ``rose``: whether the mid price was higher then."""
    later = quotes.withColumn("quote_at", F.col("at")).withColumn("at", F.col("at") + F.lit(to_micros(horizon)))
    known = latest_before(later, quotes.select("symbol", "at", F.col("mid").alias("then")), ["symbol"], "at", CHUNK_US)
    return known.filter(F.col("last_fact_at") >= F.col("at")).withColumn("rose", F.col("fact.then") > F.col("mid")).withColumn("at", F.col("quote_at")).drop("fact", "last_fact_at", "quote_at")


def fit(examples: DataFrame) -> PipelineModel:
    """A model of ``rose``; its penalty keeps it near the overall share where the features tell little."""
    features = ["spread", *[f"{kind}_{s}" for kind in ("move", "flow") for s in LOOK_BACKS]]
    steps = [
        VectorAssembler(inputCols=features, outputCol="raw"), StandardScaler(withMean=True, inputCol="raw", outputCol="features"),
        LogisticRegression(labelCol="label", regParam=0.02, maxIter=50, probabilityCol="chances"),
    ]
    return Pipeline(stages=steps).fit(examples.withColumn("label", F.col("rose").cast("double")))


def score(model: PipelineModel, quotes: DataFrame) -> DataFrame:
    """``quotes`` with ``probability`` that the mid price rises."""
    chances = vector_to_array(F.col("chances"))
    return model.transform(quotes).withColumn("probability", F.when(F.size(chances) > 1, chances[1]).otherwise(0.0)).drop("raw", "features", "chances", "rawPrediction", "prediction")
