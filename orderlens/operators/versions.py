"""Recovering current state from append-only version logs.

The staging layer appends every extracted version of a row; nothing is ever
updated in place. The current state of a key is the newest of its versions
(see :mod:`orderlens.functions.versions` for the exact order).

On Spark the newest version is ``max`` of a struct per key, whose fields are
the version order followed by the remaining columns: struct comparison is
field by field with NULL lowest, which is exactly the tie-break rule, and a
leading "version is NULL" flag makes an undated version the newest. The
aggregate runs partially in every map task, so each task sends at most one
row per key through the shuffle and a key holding a huge share of all
versions is reduced before it reaches a single task. It sorts on the key
alone, unlike ranking with ``row_number()``. The window form, :func:`latest_version`, remains for orders mixing directions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.versions import ITEM_VERSION_ORDER, ORDER_VERSION_ORDER

# The tie-break prefix that decides which order version is current for the
# business columns; columns outside it only break ties between rows that
# agree on all of these.
ORDER_DECIDING = ["order_id", "updated_at", "extract_timestamp", "status",
                  "delivery_date", "customer_id"]
ITEM_DECIDING = ["order_item_id", "updated_at", "extract_timestamp", "product_id",
                 "order_id", "quanity"]


def latest_version(log: DataFrame, key: str | list[str], order: list[Column]) -> DataFrame:
    """One row per ``key``: the first row under ``order``.

    ``row_number() == 1`` over a window partitioned by the key; Spark adds a
    partial ``WindowGroupLimit`` before the shuffle, so each map task keeps
    one row per key. Use it when the order mixes directions.
    """
    keys = [key] if isinstance(key, str) else list(key)
    window = Window.partitionBy(*keys).orderBy(*order)
    return (log.withColumn("__rank", F.row_number().over(window))
            .where(F.col("__rank") == 1)
            .drop("__rank"))


def _ranked(log: DataFrame, keys: list[str], version: str, ties: list[str], undated_newest: bool) -> Column:
    """All columns but the keys as a struct that is greatest for the newest version."""
    named = [c for c in ties if c in log.columns and c not in keys and c != version]
    rest = [c for c in log.columns if c not in keys and c != version and c not in named]
    undated = [F.col(version).isNull().alias("__undated")] if undated_newest else []
    return F.struct(*undated, *[F.col(c) for c in [version] + named + rest])


def newest_per_key(log: DataFrame, key: str | list[str], version: str, ties: list[str],
                   undated_newest: bool = True) -> DataFrame:
    """One row per ``key``: the newest version.

    Newest means greatest ``version``, then greatest value of each tie column
    in turn, NULL lowest everywhere, except that a NULL ``version`` is the
    newest when ``undated_newest``. Columns not named are compared last, so
    the choice is total and does not depend on input order.
    """
    keys = [key] if isinstance(key, str) else list(key)
    ranked = _ranked(log, keys, version, ties, undated_newest)
    return (log.groupBy(*keys).agg(F.max(ranked).alias("__newest"))
            .select(*keys, "__newest.*")
            .select(*log.columns))


def _pruned(log: DataFrame, keep: list[str] | None, deciding: list[str],
            ties: list[str]) -> DataFrame:
    if keep is None:
        return log
    wanted = list(dict.fromkeys(deciding + list(keep)))
    if any(c not in deciding for c in keep):
        wanted = list(dict.fromkeys(wanted + ties))
    return log.select(*[c for c in wanted if c in log.columns])


def latest_orders(staged_orders: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Current state of every order in a staged order log.

    ``keep`` names the columns the caller needs; the log is pruned to them
    (plus the columns that decide the version) before the shuffle.
    """
    log = _pruned(staged_orders, keep, ORDER_DECIDING, ORDER_VERSION_ORDER)
    out = newest_per_key(log, "order_id", "updated_at", ORDER_VERSION_ORDER)
    return out.select(*keep) if keep is not None else out


def latest_order_items(staged_items: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Current state of every order item in a staged item log."""
    log = _pruned(staged_items, keep, ITEM_DECIDING, ITEM_VERSION_ORDER)
    out = newest_per_key(log, "order_item_id", "updated_at", ITEM_VERSION_ORDER)
    return out.select(*keep) if keep is not None else out


def compact_version_log(staged_orders: DataFrame) -> DataFrame:
    """Collapse exact repeats and re-reads: one row per distinct version.

    Rows that agree in every column but ``extract_timestamp`` (NULLs equal) are
    one version, kept with its earliest load time. Grouping aggregates
    partially on the map side, so repeated rows are merged before the shuffle.
    """
    version_cols = [c for c in staged_orders.columns if c != "extract_timestamp"]
    return (staged_orders.groupBy(*version_cols)
            .agg(F.min("extract_timestamp").alias("extract_timestamp"))
            .select(*staged_orders.columns))


def split_at(staged_orders: DataFrame, as_of: Column) -> tuple[DataFrame, DataFrame]:
    """Split a log into versions before ``as_of`` and versions at or after it
    (NULL ``updated_at`` counts as after, since it ranks newest)."""
    before = staged_orders.where(F.col("updated_at") < as_of)
    after = staged_orders.where((F.col("updated_at") >= as_of) | F.col("updated_at").isNull())
    return before, after


def overlay_newest(state: DataFrame, delta: DataFrame, key: str, version: str,
                   ties: list[str], undated_newest: bool = True) -> DataFrame:
    """Newest row per ``key`` over a state (one row per key) plus new rows.

    The new rows are reduced to one per key, which is then compared with the state's row:
    choosing the newest is associative, so the result equals ranking everything together.
    Spark sends the reduced rows to the state when they are small enough. Both joins
    use them in the same form, so they are worked out once; a join on plain equality would
    filter NULL keys from one of the two.
    """
    new = newest_per_key(delta.select(*state.columns), key, version, ties, undated_newest)
    new = new.select(F.col(key).alias("__key"), _ranked(new, [key], version, ties, undated_newest).alias("__new"))
    old = state.select(key, _ranked(state, [key], version, ties, undated_newest).alias("__old"))
    same = F.col(key).eqNullSafe(F.col("__key"))
    kept = old.join(new, same, "left").select(key, F.greatest("__old", "__new").alias("__row"))
    added = new.join(state.select(key), same, "left_anti").select("__key", "__new")
    return kept.union(added).select(key, "__row.*").select(*state.columns)


def merge_current(state: DataFrame, delta: DataFrame, key: str = "order_id",
                  ties: list[str] = ORDER_VERSION_ORDER) -> DataFrame:
    """Fold new versions into a stored current state.

    Only the state and the delta are read, never the full log, and only the
    keys the delta touches are re-ranked.
    """
    return overlay_newest(state, delta, key, "updated_at", ties)
