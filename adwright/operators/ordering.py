"""Order-dependent reads: first match, pages and the byte-capped window.

Arrival order is the ``seq`` column (unique and increasing). Every operator
here bounds the rows it orders: ``limit`` after ``orderBy`` plans as a
per-partition top-k (``TakeOrderedAndProject``), so no full sort of the
table ever happens, and the final windows run over at most that many rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adwright.functions.json import document_bytes

LIVE_BUDGET_BYTES = 100_000


def first_match(df: DataFrame, predicate: Column, order: str = "seq") -> DataFrame:
    """The first matching row in arrival order, or no row."""
    return df.where(predicate).orderBy(F.col(order).asc()).limit(1)


def paginate(df: DataFrame, page: int = 1, page_size: int = 10,
             order: list[str] | str = "seq") -> DataFrame:
    """One page in a total order, with each row's 1-based ``position``.

    Skips ``(page - 1) * page_size`` rows and takes ``page_size``; fewer or
    none when the input is short. ``order`` must be a unique key so pages
    are stable. Page or size below 1 raises.
    """
    if page < 1 or page_size < 1:
        raise ValueError("page and page size must be at least 1")
    keys = [order] if isinstance(order, str) else list(order)
    skip = (page - 1) * page_size
    top = df.orderBy(*[F.col(k).asc() for k in keys]).limit(skip + page_size)
    rank = F.row_number().over(Window.orderBy(*[F.col(k).asc() for k in keys]))
    return (top.withColumn("position", rank.cast("bigint"))
            .where(F.col("position") > skip))


def retain_latest(df: DataFrame, budget: int = LIVE_BUDGET_BYTES,
                  size: Column | None = None, order: str = "seq",
                  first_guess: int = 256) -> DataFrame:
    """Newest rows whose sizes add up to at most ``budget`` bytes.

    Going from the largest ``order`` value down, rows are kept while the
    running total including the row stays within the budget; the first row
    that would exceed it ends the window. Adds ``bytes`` (the row's size,
    by default the UTF-8 length of its compact JSON document) and ``rank``
    (1 for the newest).

    Only the table's tail is sized: a top-k over the ``order`` column alone
    finds the k-th newest value, and rows at or above it are read with that
    bound pushed into the scan (row groups of older rows are skipped by
    their statistics when ``order`` grows with ingest time). k grows
    fourfold until the tail holds more bytes than the budget or the whole
    table, so the window's running sum never spans more than that tail.
    """
    sized_col = size if size is not None else document_bytes()
    k = max(1, first_guess)
    while True:
        top = df.select(order).orderBy(F.col(order).desc()).limit(k)
        lowest, found = top.agg(F.min(order), F.count(F.lit(1))).first()
        if lowest is None:
            return df.withColumn("bytes", sized_col).withColumn(
                "rank", F.lit(None).cast("int")).limit(0)
        tail = df.where(F.col(order) >= lowest).withColumn("bytes", sized_col)
        total = tail.agg(F.sum("bytes")).first()[0] or 0
        if total > budget or found < k:
            break
        k *= 4
    w = Window.orderBy(F.col(order).desc())
    running = F.sum("bytes").over(w.rowsBetween(Window.unboundedPreceding, 0))
    return (tail.withColumn("rank", F.row_number().over(w).cast("int"))
            .withColumn("_running", running)
            .where(F.col("_running") <= budget)
            .drop("_running"))
