"""The tidy fact table and the jobs that read it across releases.

A fact is one (set, dataset, country, period) value in thousands of bags,
from the producer crop-year sheets and the member and non-member trade
sheets.  ``period`` is the crop-year label or the calendar year as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetwise.functions.text import PRODUCER_CROP_DATASETS
from sheetwise.operators.lookups import bounded_broadcast
from sheetwise.session import checkpoint_root

SET_KEYS = ["publisher", "commodity", "release"]


def facts_from_trade(rows: DataFrame) -> DataFrame:
    """Facts from one pass of crop-year and trade rows after the combined split.

    Crop-year periods are the header label; trade periods are the calendar
    year as text.  Combined rows are dropped, as in the trade table.
    """
    crop = F.col("dataset").isin(*PRODUCER_CROP_DATASETS)
    kept = rows.filter(F.col("part").isNull() | (F.col("part") != "combined"))
    period = F.when(crop, F.col("header")).otherwise(F.col("calendar_year").cast("string"))
    return kept.select(*SET_KEYS, "dataset", "country", period.alias("period"),
                       F.col("filled").alias("value_1k_bags"), "file_id")


def release_value_changes(facts: DataFrame) -> DataFrame:
    """Restated figures: a fact's value against the same fact in the previous release."""
    keys = ["publisher", "commodity", "dataset", "country", "period"]
    w = Window.partitionBy(*keys).orderBy("release")
    f = facts.select(*keys, "release", "value_1k_bags",
                     F.lag("release").over(w).alias("prev_release"),
                     F.lag("value_1k_bags").over(w).alias("prev_value_1k_bags"))
    changed = F.col("prev_release").isNotNull() & ~F.col("value_1k_bags").eqNullSafe(
        F.col("prev_value_1k_bags"))
    return f.filter(changed).select(*keys, "release", "prev_release", "value_1k_bags",
                                    "prev_value_1k_bags")


def value_coverage(facts: DataFrame) -> DataFrame:
    """Rows, non-null values and distinct countries per set, dataset and period."""
    return facts.groupBy(*SET_KEYS, "dataset", "period").agg(
        F.count("*").alias("n_rows"), F.count("value_1k_bags").alias("n_values"),
        F.countDistinct("country").alias("n_countries"))


def publisher_consensus(facts: DataFrame) -> DataFrame:
    """One series per commodity, dataset and country from all publishers' figures, and their spread.

    A publisher's figure is that of its latest release to have one, so older
    releases fill in what newer ones lack, and every publisher weighs the same.
    """
    keys = ["commodity", "dataset", "country", "period"]
    # Releases lie in different sets, so adding up before the shuffle would save nothing; one serves both groups.
    latest = (facts.filter(F.col("country").isNotNull() & F.col("value_1k_bags").isNotNull())
              .select(*keys, "publisher", "release", "value_1k_bags").repartition(*keys)
              .groupBy(*keys, "publisher").agg(F.max(F.struct("release", "value_1k_bags")).alias("_figure")))
    value = F.col("_figure.value_1k_bags")
    return latest.groupBy(*keys).agg(
        F.count("*").alias("n_publishers"), F.median(value).alias("value_1k_bags"),
        F.min(value).alias("low"), F.max(value).alias("high"), F.max("_figure.release").alias("latest_release"))


def approx_distinct_countries(facts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct non-null countries per commodity and dataset (HyperLogLog++)."""
    return facts.groupBy("commodity", "dataset").agg(
        F.approx_count_distinct("country", rsd=rsd).cast("bigint").alias("n_countries_approx"))


def approx_price_quantiles(indicator_prices: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of monthly prices per commodity and indicator."""
    p = indicator_prices.filter(F.col("indicator_price_cents_per_lb").isNotNull())
    q = F.percentile_approx("indicator_price_cents_per_lb", [0.5, 0.9], accuracy)
    g = p.groupBy("commodity", "indicator_name").agg(q.alias("_q"))
    return g.select("commodity", "indicator_name", F.col("_q")[0].alias("p50"),
                    F.col("_q")[1].alias("p90"))


def impute_missing_values(facts: DataFrame) -> DataFrame:
    """Fill blank facts from the same figure in other releases, then from the series' history.

    Order of preference for a missing value:

    1. ``release``: the same fact (publisher, commodity, dataset, country,
       period) in the nearest earlier release that has it, else the nearest
       later one; publishers restate most figures unchanged.
    2. ``interpolated``: linear in the period's year between the nearest
       reported years before and after, within the set's series.
    3. ``carried``: the nearest reported year of the series, before or after.

    Reported values are never changed; ``method`` is null for them, and a
    value nothing can fill stays null.  Crop-year periods are ordered by
    their starting year.
    """
    year = F.substring(F.col("period"), 1, 4).try_cast("int")
    # One shuffle serves both the releases of a fact and the series of a set.
    f = facts.repartition("publisher", "commodity", "dataset", "country").withColumn("_year", year)
    peer_keys = ["publisher", "commodity", "dataset", "country", "period"]
    by_release = Window.partitionBy(*peer_keys).orderBy("release")
    earlier = F.last("value_1k_bags", ignorenulls=True).over(
        by_release.rowsBetween(Window.unboundedPreceding, -1))
    later = F.first("value_1k_bags", ignorenulls=True).over(
        by_release.rowsBetween(1, Window.unboundedFollowing))
    f = f.withColumn("_peer", F.coalesce(earlier, later))

    series = Window.partitionBy(*SET_KEYS, "dataset", "country").orderBy("_year")
    point = F.when(F.col("value_1k_bags").isNotNull() & F.col("_year").isNotNull(),
                   F.struct(F.col("_year").alias("y"), F.col("value_1k_bags").alias("v")))
    f = (f.withColumn("_prev", F.last(point, ignorenulls=True).over(
            series.rowsBetween(Window.unboundedPreceding, -1)))
         .withColumn("_next", F.first(point, ignorenulls=True).over(
            series.rowsBetween(1, Window.unboundedFollowing))))
    span = (F.col("_next.y") - F.col("_prev.y")).cast("double")
    interp = F.col("_prev.v") + (F.col("_next.v") - F.col("_prev.v")) * (
        (F.col("_year") - F.col("_prev.y")).cast("double") / span)
    carried = F.coalesce(F.col("_prev.v"), F.col("_next.v"))
    has_both = F.col("_prev").isNotNull() & F.col("_next").isNotNull()
    reported = F.col("value_1k_bags").isNotNull()
    method = (F.when(reported, F.lit(None).cast("string"))
              .when(F.col("_peer").isNotNull(), F.lit("release"))
              .when(has_both, F.lit("interpolated"))
              .when(carried.isNotNull(), F.lit("carried")))
    value = (F.when(reported, F.col("value_1k_bags"))
             .when(F.col("_peer").isNotNull(), F.col("_peer"))
             .when(has_both, interp)
             .otherwise(carried))
    return f.select(*SET_KEYS, "dataset", "country", "period", value.alias("value_1k_bags"),
                    reported.alias("reported"), method.alias("method"), "file_id")


def alias_chain_resolution(aliases: DataFrame) -> DataFrame:
    """Follow alias links from each name until they stop changing.

    ``steps`` counts links followed (a self-link counts 0).  When a name is
    reached a second time the chain is a cycle: ``final_name`` is null and
    ``steps`` is the number of links followed until the repeat.  The alias
    table is a small lookup, so each round is a broadcast join; a chain
    cannot be longer than the number of links, which bounds the rounds.
    """
    checkpoint_root(aliases.sparkSession)
    links = aliases.select("alias_set", "name", "population_name").dropDuplicates(["alias_set", "name"])
    n_links = links.count()
    hop = bounded_broadcast(links.select(F.col("alias_set").alias("_s"), F.col("name").alias("_n"),
                                         F.col("population_name").alias("_t")))
    state = links.select("alias_set", "name", F.col("name").alias("cur"),
                         F.array(F.col("name")).alias("seen"), F.lit(0).alias("steps"),
                         F.lit(False).alias("cycle"), F.lit(True).alias("active"))
    for _ in range(n_links + 1):
        j = state.join(hop, (state["alias_set"] == hop["_s"]) & (state["cur"] == hop["_n"]), "left")
        moves = F.col("active") & F.col("_t").isNotNull() & (F.col("_t") != F.col("cur"))
        repeat = moves & F.array_contains(F.col("seen"), F.col("_t"))
        state = j.select(
            "alias_set", "name",
            F.when(moves, F.col("_t")).otherwise(F.col("cur")).alias("cur"),
            F.when(moves, F.array_append(F.col("seen"), F.col("_t"))).otherwise(F.col("seen")).alias("seen"),
            (F.col("steps") + moves.cast("int")).alias("steps"),
            (F.col("cycle") | repeat).alias("cycle"),
            (moves & ~repeat).alias("active"))
        state = state.checkpoint()
        if state.filter(F.col("active")).limit(1).count() == 0:
            break
    return state.select("alias_set", "name",
                        F.when(~F.col("cycle"), F.col("cur")).alias("final_name"),
                        F.col("steps").cast("int"))
