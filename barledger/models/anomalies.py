"""Per-ticker anomaly scoring that ranks ingested bars for review.

Each bar has four features: its close relative to neighbouring closes in the same fetch, its price
range, its return relative to its sector on the same day, and its volume. Each ticker's baseline
consists of every feature's median and its lower and upper spreads. These are robust to rare
outliers, while recurring patterns, such as an illiquid stock's no-trade days, widen the spreads.
"""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barledger.functions.dates import utc_day
from barledger.functions.money import positive_or_null
from barledger.operators.offsets import with_offsets
from barledger.operators.partitioning import join_summary
from barledger.operators.prices import get_latest_bars
from barledger.schemas import PRICE_COLUMNS
from barledger.scratch import materialize

# Lower bound on each feature's spread, so that a stale ticker's first tick is not flagged.
MIN_SPREADS = {"level": 0.005, "range": 0.002, "peer_move": 0.002, "volume": 0.1}
_BAR_KEYS = ["ticker", "trade_day"]
_FETCH_KEYS = ["ticker", "fetch_id"]
_NEIGHBOUR_DAYS = 3
_TAIL_PROBABILITY = 0.05
_TAIL_Z_SCORE = NormalDist().inv_cdf(1 - _TAIL_PROBABILITY)
_MIN_PEERS = 5


def score_bar_anomalies(raw: DataFrame, tickers: DataFrame) -> DataFrame:
    """Score every distinct ingested version of a bar that has a date and four positive prices.

    `score` is the Euclidean norm of the bar's four robust z-scores, and `reason` names the largest
    in magnitude. `review_rank` is 1 for the most anomalous; ties share a rank. `row_id` identifies
    the latest ingested row with these values. Rows that cannot be scored are left to the rule-based
    checks in `quarantine_bad_bars`.
    """
    prices = raw.withColumns(
        {name: positive_or_null(F.col(name)) for name in PRICE_COLUMNS}
    )
    valid_bars = prices.dropna(subset=[*PRICE_COLUMNS, "date"])
    dated_bars = valid_bars.withColumn("trade_day", utc_day(F.col("date")))
    bars = materialize(
        get_latest_bars(dated_bars, [*_BAR_KEYS, *PRICE_COLUMNS, "v"]), "bars"
    )

    # A stock split rescales a whole fetch, so compare each close with others from the same fetch.
    fetch_bars = get_latest_bars(dated_bars, [*_FETCH_KEYS, "trade_day"])
    fetch_medians = fetch_bars.select(
        *_FETCH_KEYS,
        "trade_day",
        _rolling_median_close(_FETCH_KEYS).alias("fetch_close"),
    )
    latest_bars = get_latest_bars(bars, _BAR_KEYS).select(
        *_BAR_KEYS,
        F.col("row_id").alias("newest_row_id"),
        _log_ratio("close", "open").alias("move"),
        _rolling_median_close(["ticker"]).alias("newest_close"),
    )
    with_medians = bars.join(fetch_medians, [*_FETCH_KEYS, "trade_day"])
    features = materialize(
        _compute_features(with_medians, _with_peer_move(latest_bars, tickers)),
        "measures",
    )
    scored = _with_anomaly_score(
        join_summary(
            features, _compute_ticker_baselines(features.filter("is_newest")), "ticker"
        )
    )
    return _with_review_rank(materialize(scored, "scores"))


def _rolling_median_close(partition_cols: list[str]) -> Column:
    """Return the median close of a bar's neighbours. Expects one bar per day in each partition."""
    window = Window.partitionBy(*partition_cols).orderBy("trade_day")
    offsets = [
        offset for offset in range(-_NEIGHBOUR_DAYS, _NEIGHBOUR_DAYS + 1) if offset
    ]
    closes = [F.lag("close", offset).over(window) for offset in offsets]
    neighbour_closes = F.array_compact(F.array(*closes))
    return F.get(
        F.sort_array(neighbour_closes), F.shiftright(F.array_size(neighbour_closes), 1)
    )


def _with_peer_move(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    with_sector = bars.join(tickers.select("ticker", "sector"), "ticker", "left")
    median_move = F.when(F.count("*") >= _MIN_PEERS, F.percentile_approx("move", 0.5))
    sector_moves = with_sector.groupBy("sector", "trade_day").agg(
        median_move.alias("sector_move")
    )
    return join_summary(with_sector, sector_moves, ["sector", "trade_day"], "left")


def _compute_features(bars: DataFrame, daily_stats: DataFrame) -> DataFrame:
    max_price = F.greatest(*PRICE_COLUMNS)
    min_price = F.least(*PRICE_COLUMNS)
    return bars.join(daily_stats, _BAR_KEYS).select(
        "row_id",
        *_BAR_KEYS,
        "close",
        (F.col("row_id") == F.col("newest_row_id")).alias("is_newest"),
        _log_ratio("close", F.coalesce("fetch_close", "newest_close", "close")).alias(
            "level"
        ),
        _log_ratio(max_price, min_price).alias("range"),
        (_log_ratio("close", "open") - F.coalesce("sector_move", F.lit(0.0))).alias(
            "peer_move"
        ),
        F.asinh("v").alias("volume"),
    )


def _compute_ticker_baselines(features: DataFrame) -> DataFrame:
    percentiles = [
        F.percentile(name, [_TAIL_PROBABILITY, 0.5, 1 - _TAIL_PROBABILITY]).alias(
            f"{name}_norm"
        )
        for name in MIN_SPREADS
    ]
    return features.groupBy("ticker").agg(*percentiles)


def _with_anomaly_score(features: DataFrame) -> DataFrame:
    deviations = {f"{name}_deviation": _deviation(name) for name in MIN_SPREADS}
    l2_norm = F.sqrt(sum(F.col(name) ** 2 for name in deviations))
    magnitudes = [
        F.struct(F.abs(f"{name}_deviation").alias("size"), F.lit(name).alias("name"))
        for name in MIN_SPREADS
    ]
    return features.withColumns(deviations).select(
        "row_id",
        *_BAR_KEYS,
        "close",
        *deviations,
        F.greatest(*magnitudes)["name"].alias("reason"),
        l2_norm.alias("score"),
    )


def _deviation(feature: str) -> Column:
    lower, median, upper = (F.col(f"{feature}_norm")[i] for i in range(3))
    tail_distance = F.when(F.col(feature) < median, median - lower).otherwise(
        upper - median
    )
    spread = F.greatest(tail_distance / _TAIL_Z_SCORE, F.lit(MIN_SPREADS[feature]))
    return F.coalesce((F.col(feature) - median) / spread, F.lit(0.0))


def _with_review_rank(scored: DataFrame) -> DataFrame:
    score_offsets = with_offsets(
        scored.groupBy("score").count(), "count", [], [F.desc("score")]
    )
    ranks = score_offsets.select("score", (F.col("offset") + 1).alias("review_rank"))
    return scored.join(ranks, "score").select(*scored.columns, "review_rank")


def _log_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    return F.log(numerator) - F.log(denominator)
