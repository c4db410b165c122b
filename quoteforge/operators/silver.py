"""Bronze to silver: one clean, deduplicated price series per asset.

Spot quotes become rows at their collection time cut to the second.  History
payloads are exploded into points, one per ``[epoch_ms, price]`` item, and a
USD point pairs with a BRL point of the same asset at exactly the same
millisecond, whichever payloads they came from.  Among all candidates for one
``(asset, price_timestamp)`` the newest collection wins; then spot before
history; then higher id; then later array position; then the BRL side's
collection time, id and position, all descending.  Invalid prices are dropped
before choosing, so a newer bad row never hides an older good one.

Plan shape: one aggregate keyed by ``(asset, price_timestamp)`` reduces
spot rows and each currency's history points to their best candidate side by
side, and the pair is formed after the reduction.  Because the winner of the
joined pairs is the best USD point combined with the best BRL point, this
gives the same rows as joining first, without the k-squared fan-out of
overlapping backfills and without a join.  Partial aggregation runs before
the single shuffle, and a hot asset spreads over as many keys as it has
timestamps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteforge.functions import json as J
from quoteforge.functions.columns import settle
from quoteforge.functions.time import epoch_ms_to_timestamp, truncate_second
from quoteforge.schemas import HISTORY_SOURCE, PRICE, RATE, SILVER_COLUMNS, SPOT_SOURCE

KEYS = ["asset", "price_timestamp"]


def implied_fx(usd: Column | str, brl: Column | str) -> Column:
    """BRL per USD to 4 places, halves away from zero; null unless USD is positive."""
    u, b = J.col_of(usd), J.col_of(brl)
    return F.when(u > 0, F.round(b / u, 4)).cast(RATE)


def positive_prices(df: DataFrame, usd: str = "btc_usd", brl: str = "btc_brl") -> DataFrame:
    """Rows whose two prices are present and positive."""
    return df.filter((F.col(usd) > 0) & (F.col(brl) > 0))


def _number_column(df: DataFrame, x: str, out: str, target: str) -> DataFrame:
    """Add ``out``: the variant in column ``x`` cast to ``target`` when it is a JSON number."""
    t = f"{out}_type"
    df = df.withColumn(t, F.schema_of_variant(F.col(x)))
    is_num = F.coalesce(F.col(t).isin(*J.NUMBER_TYPES) | F.col(t).startswith("DECIMAL"), F.lit(False))
    return df.withColumn(out, F.when(is_num, F.try_variant_get(F.col(x), "$", target))).drop(t)


def extract_realtime(raw_realtime: DataFrame, usd: str = "usd", brl: str = "brl") -> DataFrame:
    """Flatten each stored spot quote into ``id, asset, price_timestamp, btc_usd, btc_brl,
    source, collected_at``.  Prices are null when unreadable; non-positive ones are kept.

    Staged projections: the payload is parsed once per row.  The two prices are taken from the
    quote by path, which is faster than making a map of all its members."""
    d = raw_realtime.select("id", "asset", "collected_at", "payload")
    d = d.withColumn("_quote", J.member(J.as_object(J.parse("payload")), F.col("asset")))
    d = d.withColumn("_usd", J.at_key("_quote", usd)).withColumn("_brl", J.at_key("_quote", brl))
    d = _number_column(d, "_usd", "btc_usd", PRICE.simpleString())
    d = _number_column(d, "_brl", "btc_brl", PRICE.simpleString())
    out = d.select(
        "id",
        "asset",
        truncate_second("collected_at").alias("price_timestamp"),
        "btc_usd",
        "btc_brl",
        F.lit(SPOT_SOURCE).alias("source"),
        "collected_at",
    )
    return settle(out, ["btc_usd", "btc_brl"])


def explode_history(raw_historical: DataFrame) -> DataFrame:
    """One row per item of ``usd_prices`` and ``brl_prices`` of every stored history payload.

    Output: ``id, asset, currency, pos, price_timestamp, price, collected_at``.
    Items whose first element is not a number (or not a valid time) give no row;
    ``price`` is null when the second element is not a number.
    """
    d = raw_historical.select("id", "asset", "collected_at", "payload")
    d = d.select("id", "asset", "collected_at", J.as_object(J.parse("payload")).alias("_root"))
    series = F.array(
        F.struct(F.lit("usd").alias("currency"), J.as_array(J.member(F.col("_root"), "usd_prices")).alias("items")),
        F.struct(F.lit("brl").alias("currency"), J.as_array(J.member(F.col("_root"), "brl_prices")).alias("items")),
    )
    per_series = d.select("id", "asset", "collected_at", F.explode(series).alias("s"))
    items = per_series.select(
        "id",
        "asset",
        "collected_at",
        F.col("s.currency").alias("currency"),
        F.posexplode("s.items").alias("pos", "item"),
    )
    items = items.withColumn("_pair", J.as_array(F.col("item")))
    items = items.withColumn("_ts", J.element(F.col("_pair"), 0)).withColumn("_px", J.element(F.col("_pair"), 1))
    items = _number_column(items, "_ts", "_ms", "decimal(38,6)")
    items = _number_column(items, "_px", "price", PRICE.simpleString())
    out = items.select(
        "id",
        "asset",
        "currency",
        F.col("pos").cast("int").alias("pos"),
        epoch_ms_to_timestamp(F.col("_ms")).alias("price_timestamp"),
        "price",
        "collected_at",
    )
    return settle(out, ["price_timestamp", "price"]).filter(F.col("price_timestamp").isNotNull())


def align_currencies(points: DataFrame) -> DataFrame:
    """Every pair of a USD and a BRL point with equal asset and exact timestamp.

    k overlapping payloads give k-squared rows for a timestamp; this is the
    audit view of the pairing.  ``build_silver`` never materializes it.
    """
    usd = points.filter(F.col("currency") == "usd").select(
        F.col("id").alias("usd_id"),
        F.col("pos").alias("usd_pos"),
        "asset",
        "price_timestamp",
        F.col("price").alias("btc_usd"),
        "collected_at",
    )
    brl = points.filter(F.col("currency") == "brl").select(
        F.col("id").alias("brl_id"),
        F.col("pos").alias("brl_pos"),
        "asset",
        "price_timestamp",
        F.col("price").alias("btc_brl"),
    )
    joined = usd.join(brl, KEYS, "inner")
    return joined.select(
        "usd_id", "usd_pos", "brl_id", "brl_pos", "asset", "price_timestamp", "btc_usd", "btc_brl", "collected_at"
    )


def spot_candidates(raw_realtime: DataFrame) -> DataFrame:
    """Spot rows with positive prices as ``asset, price_timestamp, spot``; the greatest ``spot`` is the best."""
    spot = positive_prices(extract_realtime(raw_realtime))
    return spot.select(*KEYS, F.struct("collected_at", "id", "btc_usd", "btc_brl").alias("spot"))


def history_candidates(raw_historical: DataFrame) -> DataFrame:
    """Positive history points as ``asset, price_timestamp, usd, brl``; a point fills its currency's side."""
    points = explode_history(raw_historical).filter(F.col("price") > 0)
    side = F.struct("collected_at", "id", "pos", "price")
    return points.select(
        *KEYS,
        F.when(F.col("currency") == "usd", side).alias("usd"),
        F.when(F.col("currency") == "brl", side).alias("brl"),
    )


def best_candidates(raw_realtime: DataFrame | None, raw_historical: DataFrame | None, known: DataFrame | None = None) -> DataFrame:
    """The best spot quote, USD point and BRL point of each asset and timestamp, side by side.

    ``known`` has such rows of other bronze rows, which then need no parsing.  Partial aggregation runs before the shuffle.
    With nothing else to compare, ``known`` is the result.
    """
    if known is not None and raw_realtime is None and raw_historical is None:
        return known
    parts = [] if known is None else [known]
    if raw_realtime is not None:
        parts.append(spot_candidates(raw_realtime))
    if raw_historical is not None:
        parts.append(history_candidates(raw_historical))
    if not parts:
        raise ValueError("build_silver needs at least one bronze table")
    candidates = parts[0]
    for p in parts[1:]:
        candidates = candidates.unionByName(p, allowMissingColumns=True)
    return candidates.groupBy(*KEYS).agg(*[F.max(c).alias(c) for c in candidates.columns if c not in KEYS])


def winners(best: DataFrame) -> DataFrame:
    """The winning prices of each asset and timestamp, with their source and payload ids, from ``best_candidates``.

    The best pair of a timestamp is its best USD point with its best BRL point, so
    pairing after the reduction gives the same winner as joining every USD point to
    every BRL point, with no join and one parse of each payload.  Between the best quote and
    the best pair the collection time decides, and the quote wins a tie.  Other columns are kept.
    """
    spot, usd, brl = (F.col(c) if c in best.columns else None for c in ("spot", "usd", "brl"))
    if usd is None:
        found, is_spot = spot.isNotNull(), F.lit(True)
    elif spot is None:
        found, is_spot = usd.isNotNull() & brl.isNotNull(), F.lit(False)
    else:
        paired = usd.isNotNull() & brl.isNotNull()
        found = spot.isNotNull() | paired
        newer = F.coalesce(spot["collected_at"] >= usd["collected_at"], usd["collected_at"].isNull())
        is_spot = spot.isNotNull() & (~paired | newer)

    def chosen(of_spot: str, side: Column | None, of_side: str) -> Column:
        if side is None:
            return spot[of_spot]
        return side[of_side] if spot is None else F.when(is_spot, spot[of_spot]).otherwise(side[of_side])

    return best.filter(found).select(
        *[c for c in best.columns if c not in ("spot", "usd", "brl")],
        chosen("btc_usd", usd, "price").alias("btc_usd"),
        chosen("btc_brl", brl, "price").alias("btc_brl"),
        F.when(is_spot, SPOT_SOURCE).otherwise(HISTORY_SOURCE).alias("source"),
        chosen("collected_at", usd, "collected_at").alias("collected_at"),
        chosen("id", usd, "id").alias("usd_id"),
        chosen("id", brl, "id").alias("brl_id"),
    )


def series_of(best: DataFrame) -> DataFrame:
    """The silver series from ``best_candidates``; columns beside the candidates are kept at the end."""
    won = winners(best)
    others = [c for c in best.columns if c not in (*KEYS, "spot", "usd", "brl")]
    priced = won.select(
        *KEYS,
        F.col("btc_usd").cast(PRICE).alias("btc_usd"),
        F.col("btc_brl").cast(PRICE).alias("btc_brl"),
        implied_fx("btc_usd", "btc_brl").alias("usd_brl"),
        "source",
        "collected_at",
        *others,
    )
    return priced.select(*SILVER_COLUMNS, *others)


def build_silver(raw_realtime: DataFrame | None, raw_historical: DataFrame | None, known: DataFrame | None = None) -> DataFrame:
    """The silver series from bronze spot quotes and price histories, and the ``best_candidates`` ``known`` of others."""
    return series_of(best_candidates(raw_realtime, raw_historical, known))


def price_origins(raw_realtime: DataFrame | None, raw_historical: DataFrame | None) -> DataFrame:
    """The silver series' keys with the payloads behind them: ``bronze_table``, ``usd_id`` and ``brl_id``.

    A spot row has both prices from one payload; a history row may have them from two.
    """
    spot = F.col("source") == SPOT_SOURCE
    return winners(best_candidates(raw_realtime, raw_historical)).select(
        *KEYS,
        F.when(spot, "raw_realtime").otherwise("raw_historical").alias("bronze_table"),
        "usd_id",
        "brl_id",
    )


# --- repairs on a stored silver series -----------------------------------------------------------


def _source_rank() -> Column:
    return (
        F.when(F.col("source") == SPOT_SOURCE, F.lit(2))
        .when(F.col("source") == HISTORY_SOURCE, F.lit(1))
        .otherwise(F.lit(0))
    )


def dedup_latest(silver: DataFrame) -> DataFrame:
    """Keep the most recently collected valid row per (asset, timestamp) of a stored series.

    Ties: realtime source, then historical, then any other; then greater USD,
    then greater BRL price.  Columns are copied from the winner.
    """
    valid = positive_prices(silver)
    best = valid.groupBy(*KEYS).agg(
        F.max(
            F.struct(
                F.col("collected_at").alias("k1"),
                _source_rank().alias("k2"),
                F.col("btc_usd").alias("k3"),
                F.col("btc_brl").alias("k4"),
                F.col("usd_brl"),
                F.col("source"),
            )
        ).alias("w")
    )
    return best.select(
        *KEYS,
        F.col("w.k3").alias("btc_usd"),
        F.col("w.k4").alias("btc_brl"),
        F.col("w.usd_brl").alias("usd_brl"),
        F.col("w.source").alias("source"),
        F.col("w.k1").alias("collected_at"),
    ).select(*SILVER_COLUMNS)


def duplicate_losers(silver: DataFrame) -> DataFrame:
    """Rows of a stored series that lose deduplication (rank 2 or more), for audit."""
    valid = positive_prices(silver)
    order = Window.partitionBy(*KEYS).orderBy(
        F.col("collected_at").desc(),
        _source_rank().desc(),
        F.col("btc_usd").desc(),
        F.col("btc_brl").desc(),
    )
    ranked = valid.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") >= 2).select(
        "asset", "price_timestamp", "rank", "btc_usd", "btc_brl", "source", "collected_at"
    )


def rebuild_diff(stored: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Points that a rebuild would add, remove or give another price.

    Stored rows are deduplicated first; those without two positive prices count as absent.
    """
    old = dedup_latest(stored).select(*KEYS, F.col("btc_usd").alias("old_btc_usd"), F.col("btc_brl").alias("old_btc_brl"))
    new = rebuilt.select(*KEYS, F.col("btc_usd").alias("new_btc_usd"), F.col("btc_brl").alias("new_btc_brl"))
    change = (
        F.when(F.col("old_btc_usd").isNull(), "added")
        .when(F.col("new_btc_usd").isNull(), "removed")
        .when((F.col("old_btc_usd") != F.col("new_btc_usd")) | (F.col("old_btc_brl") != F.col("new_btc_brl")), "changed")
    )
    both = old.join(new, KEYS, "full").withColumn("change", change).filter("change is not null")
    return both.select(*KEYS, "change", "old_btc_usd", "old_btc_brl", "new_btc_usd", "new_btc_brl")
