"""Delivery bookkeeping: which delivered workbook is current, and its grid.

A *set* is one (publisher, commodity, release).  The same path can be
delivered more than once; the current delivery of a path is the one with
the latest ``modified_at`` (ties to the larger ``file_id``), whatever order
the files landed in.  Two current files of a set may derive the same
dataset name; the path that is later in code-point order wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sheetwise.functions.text import RECIPE_DATASETS, dataset_name, has_recipe
from sheetwise.operators.grid import SHEET_KEYS

SET_KEYS = ["publisher", "commodity", "release"]


#: Deliveries whose rows one task takes at most, on average: their melted sheets fit its memory.
FILES_PER_TASK = 1000


def dataset_names(files: DataFrame) -> DataFrame:
    """Each delivered file's set, dataset name and whether a recipe knows it."""
    return files.select(
        "file_id", *SET_KEYS,
        dataset_name(F.col("file_name")).alias("dataset"),
    ).withColumn("has_recipe", has_recipe(F.col("dataset")))


def delivery_flags(files: DataFrame) -> DataFrame:
    """All deliveries with ``dataset``, ``is_current`` and ``is_winner`` flags.

    ``is_winner`` marks the current delivery that owns its (set, dataset)
    after same-name clashes are resolved.  Both windows hold one path or one
    set's files, which stay small however many sets there are.
    """
    by_path = Window.partitionBy("path").orderBy(F.col("modified_at").desc(),
                                                 F.col("file_id").desc())
    flagged = (files.withColumn("dataset", dataset_name(F.col("file_name")))
               .withColumn("is_current", F.row_number().over(by_path) == 1))
    # Only current files compete for a name; superseded ones sort after them.
    ordered = flagged.withColumn("_cur_first", F.when(F.col("is_current"), 0).otherwise(1))
    by_name = Window.partitionBy(*SET_KEYS, "dataset").orderBy(
        F.col("_cur_first"), F.col("path").desc())
    rank = F.row_number().over(by_name)
    return (ordered.withColumn("is_winner", F.col("is_current") & (rank == 1))
            .drop("_cur_first"))


def current_deliveries(files: DataFrame) -> DataFrame:
    """The current delivery of every path, with its dataset name."""
    return delivery_flags(files).filter(F.col("is_current")).drop("is_current", "is_winner")


def winning_files(files: DataFrame) -> DataFrame:
    """One current file per (set, dataset): the one whose rows make the grid."""
    return (delivery_flags(files).filter(F.col("is_winner"))
            .select("file_id", *SET_KEYS, "dataset", "path"))


def latest_terms(terms: DataFrame) -> DataFrame:
    """The last of each dataset's ``winning_terms``."""
    last = F.max(F.struct("path", "modified_at", "file_id", "valid_from")).alias("_last")
    return terms.groupBy(*SET_KEYS, "dataset").agg(last).select(*SET_KEYS, "dataset", "_last.*")


def winning_terms(files: DataFrame) -> DataFrame:
    """Every file that ever won its (set, dataset), and ``valid_from``, the landing moment since which it did.

    The winner is the latest path's latest revision among all files landed so
    far, so it is a running maximum, and no file wins again after another.
    ``files`` needs ``dataset``; files that landed at the same moment compete at once.
    """
    keys = [*SET_KEYS, "dataset"]
    moments = files.groupBy(*keys, "landed_at").agg(F.max(F.struct("path", "modified_at", "file_id")).alias("_best"))
    in_order = Window.partitionBy(*keys).orderBy("landed_at")
    return (moments.withColumn("_winner", F.max("_best").over(in_order))
            .withColumn("_before", F.lag("_winner").over(in_order))
            .filter(~F.col("_winner").eqNullSafe(F.col("_before")))
            .select(*keys, "_winner.*", F.col("landed_at").alias("valid_from")))


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Collapse rows a decoder delivered twice: equal (file_id, row_no) rows are copies."""
    return rows.dropDuplicates(["file_id", "row_no"])


def current_grid(files: DataFrame, rows: DataFrame, together=None) -> DataFrame:
    """The current grid: every sheet row of each winning file, once.

    The result is hash-partitioned by set, so neither the per-sheet windows that
    follow (header, last row, heading fill-down) nor groups within a set, such as
    imports beside re-exports, shuffle anything again: melted sheets have some 30
    times as many rows.  A set has one sheet for each dataset, so it stays small.
    ``together`` may bring the sets together in another way, such as ``in_folder_order``.
    """
    return grid_of(winning_files(files), rows, files.count(), together or by_set)


def by_set(rows: DataFrame, n_files: int) -> DataFrame:
    """The rows of each set together; tasks get more with the number of files, not larger."""
    n_tasks = n_files // FILES_PER_TASK
    # With few files, the planner chooses how many tasks there are.
    few = n_tasks <= rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(*SET_KEYS) if few else rows.repartition(n_tasks, *SET_KEYS)


def in_folder_order(rows: DataFrame, n_files: int) -> DataFrame:
    """The rows of each set together, and sets of one commodity next to each other.

    A task then has few commodities, so tables made from its sheets can be written
    to a folder for each without another shuffle.
    """
    keys, n_tasks = ["commodity", "publisher", "release"], n_files // FILES_PER_TASK
    few = n_tasks <= rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartitionByRange(*keys) if few else rows.repartitionByRange(n_tasks, *keys)


def grid_of(winners: DataFrame, rows: DataFrame, n_files: int | None = None, together=by_set) -> DataFrame:
    """Every sheet row of the given files (file_id, set, dataset, path), once; ``n_files`` spares counting them."""
    joined = rows.select("file_id", "row_no", "cells").join(winners, "file_id")
    # Copies stand next to each other in the order that the sheet windows need too, so rows are
    # sorted once for all of them, and a filter on the dataset reaches the files before any shuffle.
    in_sheet = Window.partitionBy(*SHEET_KEYS).orderBy("row_no")
    above = F.lag(F.struct("row_no")).over(in_sheet)
    return (together(joined, winners.count() if n_files is None else n_files).withColumn("_above", above)
            .filter(F.col("_above").isNull() | ~F.col("_above.row_no").eqNullSafe(F.col("row_no")))
            .select(*SET_KEYS, "dataset", "file_id", "path", "row_no", "cells"))


def write_current_grid(grid: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the current grid as a parquet table partitioned by commodity."""
    grid.write.mode(mode).partitionBy("commodity").parquet(path)


def name_clashes(files: DataFrame) -> DataFrame:
    """Sets in which two or more current paths derive the same dataset name."""
    cur = current_deliveries(files)
    return (cur.groupBy(*SET_KEYS, "dataset")
            .agg(F.countDistinct("path").alias("n_files"), F.max("path").alias("winner_path"))
            .filter(F.col("n_files") >= 2))


def _file_shape(rows: DataFrame) -> DataFrame:
    """Per file: distinct rows, whether row 4 has a header, whether the body has a value."""
    non_null = F.exists("cells", lambda x: x.isNotNull())
    header_cell = F.exists(F.filter("cells", lambda x, i: i >= 1), lambda x: x.isNotNull())
    # Two flags a row are shuffled, not its cells.
    flags = rows.select("file_id", "row_no", F.when(F.col("row_no") == 4, header_cell).alias("_header"),
                        F.when(F.col("row_no") >= 5, non_null).alias("_body"))
    return distinct_rows(flags).groupBy("file_id").agg(
        F.count("*").alias("n_rows"), F.max("_header").alias("_has_header"), F.max("_body").alias("_has_body"))


def validate_deliveries(files: DataFrame, rows: DataFrame) -> DataFrame:
    """A status for every delivery: superseded, clash, no_recipe, no_header, empty_body or ok."""
    flags = delivery_flags(files)
    shape = _file_shape(rows)
    j = flags.join(shape, "file_id", "left")
    status = (F.when(~F.col("is_current"), "superseded")
              .when(~F.col("is_winner"), "clash")
              .when(~has_recipe(F.col("dataset")), "no_recipe")
              .when(~F.coalesce(F.col("_has_header"), F.lit(False)), "no_header")
              .when(~F.coalesce(F.col("_has_body"), F.lit(False)), "empty_body")
              .otherwise("ok"))
    return j.select("file_id", "dataset", status.alias("status"),
                    F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"))


def write_quarantine(statuses: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the files whose status is not ``ok`` as a quarantine list."""
    statuses.filter(F.col("status") != "ok").write.mode(mode).parquet(path)


def late_deliveries(files: DataFrame, max_lag_seconds: int = 7 * 24 * 3600) -> DataFrame:
    """Deliveries that landed long after modification, or after a newer version of their path."""
    lag = F.expr("(unix_micros(landed_at) - unix_micros(modified_at)) div 1000000")
    newer = (Window.partitionBy("path").orderBy("modified_at", "file_id")
             .rowsBetween(1, Window.unboundedFollowing))
    earliest_newer = F.min("landed_at").over(newer)
    j = files.select("file_id", "path", lag.cast("bigint").alias("lag_seconds"),
                     F.coalesce(earliest_newer < F.col("landed_at"), F.lit(False))
                     .alias("arrived_after_newer"))
    return (j.filter((F.col("lag_seconds") > max_lag_seconds) | F.col("arrived_after_newer"))
            .select("file_id", "path", "lag_seconds", "arrived_after_newer"))


def set_completeness(files: DataFrame) -> DataFrame:
    """For every set, which of the eleven recipe datasets a current delivery provides."""
    sets = files.select(*SET_KEYS).distinct()
    expected = sets.withColumn("dataset", F.explode(F.array(*[F.lit(d) for d in RECIPE_DATASETS])))
    present = (current_deliveries(files).filter(has_recipe(F.col("dataset")))
               .select(*SET_KEYS, "dataset").distinct().withColumn("present", F.lit(True)))
    j = expected.join(present, SET_KEYS + ["dataset"], "left")
    per_set = Window.partitionBy(*SET_KEYS)
    present_col = F.coalesce(F.col("present"), F.lit(False))
    return j.select(*SET_KEYS, "dataset", present_col.alias("present"),
                    F.sum(present_col.cast("int")).over(per_set).cast("int").alias("n_present_in_set"))


def repeated_sheet_rows(rows: DataFrame) -> DataFrame:
    """Per file, rows the decoder delivered more than once, before they are collapsed."""
    per_row = (rows.select("file_id", "row_no").repartition("file_id")
               .groupBy("file_id", "row_no").count())
    return (per_row.groupBy("file_id").agg(
        F.sum(F.when(F.col("count") > 1, 1).otherwise(0)).cast("bigint").alias("n_repeated_rows"),
        F.sum(F.col("count") - 1).cast("bigint").alias("n_extra"))
        .filter(F.col("n_repeated_rows") > 0))


def revision_cell_changes(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Cells whose text differs between each path's current delivery and the one it replaced."""
    by_path = Window.partitionBy("path").orderBy(F.col("modified_at").desc(),
                                                 F.col("file_id").desc())
    ranked = files.select("file_id", "path", F.row_number().over(by_path).alias("_rank"))
    pair = ranked.filter(F.col("_rank") <= 2)
    n = Window.partitionBy("path")
    pair = pair.withColumn("_n", F.count("*").over(n)).filter(F.col("_n") == 2)
    ids = pair.groupBy("path").agg(
        F.max(F.when(F.col("_rank") == 2, F.col("file_id"))).alias("old_file_id"),
        F.max(F.when(F.col("_rank") == 1, F.col("file_id"))).alias("new_file_id"))
    # Only the rows of revised files are compared for copies.
    cells = (distinct_rows(rows.join(pair.select("file_id", "path", "_rank"), "file_id"))
             .select("path", "_rank", "row_no", F.posexplode_outer("cells").alias("position", "value")))
    # A row that is present with no cells still counts as present at no position.
    cells = cells.filter(F.col("position").isNotNull())
    both = cells.groupBy("path", "row_no", "position").agg(
        F.max(F.when(F.col("_rank") == 2, F.struct(F.col("value")))).alias("_old"),
        F.max(F.when(F.col("_rank") == 1, F.struct(F.col("value")))).alias("_new"))
    diff = both.select("path", "row_no", "position",
                       F.col("_old.value").alias("old_value"), F.col("_new.value").alias("new_value"))
    diff = diff.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))
    return (diff.join(ids, "path")
            .select("path", "old_file_id", "new_file_id", "row_no",
                    F.col("position").cast("int").alias("position"), "old_value", "new_value"))
