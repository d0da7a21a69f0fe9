"""Size checks and skew handling that the other operators share."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from sortroom.functions.expressions import is_one_of

MAX_SETTINGS_ROWS = 100_000
MAX_BROADCAST_ROWS = 1_000_000
MAX_PUSHED_KEYS = 10_000
N_SALTS = 1024

# Inputs this small are broadcast without counting their rows first.
SURELY_SMALL_BYTES = 2 << 20
_MIN_BYTES_PER_TASK = 64 << 10
_FULL_SPLIT_BYTES = 32 << 20


class TooManyRowsError(ValueError):
    """A table that has to be small, such as a rule list, is not."""


def collect_bounded(
    rows: DataFrame, what: str, limit: int = MAX_SETTINGS_ROWS
) -> list[Row]:
    """All rows of a table that does not grow with the data. Fails rather than cut it short."""
    taken = rows.take(limit + 1)
    if len(taken) > limit:
        raise TooManyRowsError(f"Expected at most {limit} {what}")
    return taken


def repartition_if_small(
    rows: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Share a small input among the cores ahead of costly work on each row.

    A large input already has a split for every core and is returned as it is. The planner
    overrates the result of a join, so that is taken to be no larger than its inputs together, or
    `sized_like` the one table that bounds it.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    measured = rows if sized_like is None else sized_like
    n_bytes = min(estimate_size_bytes(measured), _estimate_input_bytes(measured))
    n_tasks = min(n_cores, n_bytes // _MIN_BYTES_PER_TASK)
    if n_tasks < 2 or n_bytes >= n_cores * _FULL_SPLIT_BYTES:
        return rows
    return rows.repartition(n_tasks)


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether a table with narrow rows has few enough of them to go to every executor."""
    return (
        estimate_size_bytes(rows) <= SURELY_SMALL_BYTES
        or rows.count() <= MAX_BROADCAST_ROWS
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """A table with narrow rows, marked for broadcast if it fits and else left to be shuffled.

    Adaptive execution would find out too, but only after it has shuffled the large side.
    """
    return F.broadcast(rows) if fits_broadcast(rows) else rows


def build_key_filter(rows: DataFrame, key: str) -> tuple[Column, bool]:
    """A filter for other tables that keeps the keys in `rows`, and whether it keeps only those.

    It lists few distinct keys and gives the range of many. Parquet skips the row groups and pages
    that cannot match, so a small batch does not read a whole table. Keys are strings or integers.
    Those of a large batch are first estimated, and not shuffled if they are clearly too many.
    """
    if estimate_size_bytes(rows) > SURELY_SMALL_BYTES:
        low, high, n_keys = rows.agg(
            F.min(key), F.max(key), F.approx_count_distinct(key)
        ).first()
        if n_keys > 2 * MAX_PUSHED_KEYS:
            return F.col(key).between(low, high), False
    distinct = rows.select(key).dropna().distinct()
    keys = [value for (value,) in distinct.orderBy(key).take(MAX_PUSHED_KEYS + 1)]
    if len(keys) > MAX_PUSHED_KEYS:
        return F.col(key).between(keys[0], rows.agg(F.max(key)).first()[0]), False
    return is_one_of(key, keys), True


def salt(row_id: str) -> Column:
    """One of `N_SALTS` values, always the same for a row, that splits a large group evenly."""
    return F.pmod(F.xxhash64(row_id), F.lit(N_SALTS))


def join_skewed(
    rows: DataFrame,
    facts: DataFrame,
    key: str,
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Join narrow `facts`, one row per key, onto `rows`, where one key may hold most rows.

    Few facts are broadcast, and many are joined by `attach_salted`.
    """
    if fits_broadcast(facts):
        return rows.join(F.broadcast(facts), key, how)
    return join_salted(rows, facts, key, row_id, how)


def join_salted(
    rows: DataFrame, facts: DataFrame, key: str, row_id: str, how: str = "left"
) -> DataFrame:
    """Like `attach_per_key`, for facts of any number and width.

    The rows are salted by `row_id` and each fact is copied to just the salts that its key occupies,
    so a hot key is spread over many tasks while an ordinary key costs no extra copies.
    """
    salted = rows.withColumn("salt", salt(row_id))
    copies = (
        salted.groupBy(key)
        .agg(F.collect_set("salt").alias("salt"))
        .join(facts, key)
        .withColumn("salt", F.explode("salt"))
    )
    return salted.join(copies, [key, "salt"], how).drop("salt")


def estimate_size_bytes(rows: DataFrame) -> int:
    """The planner's estimate, which comes from file sizes and costs no job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _estimate_input_bytes(rows: DataFrame) -> int:
    scans = rows._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(str(scans.apply(at).stats().sizeInBytes())) for at in range(scans.size())
    )
