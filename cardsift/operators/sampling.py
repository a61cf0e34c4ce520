"""Train/test splits, tuning samples and cross-validation folds.

Assignments are derived from a seeded hash of the transaction ID, so they are deterministic across runs and
independent of input partitioning and order.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    floor,
    greatest,
    least,
    lit,
    struct,
    when,
)

from cardsift.functions.hashing import fingerprint, uniform_draw
from cardsift.operators.cleaning import business_columns
from cardsift.operators.joins import join_lookup
from cardsift.operators.ordering import BUCKET, bucket_count, running_totals
from cardsift.schema import DEFAULT_SEED, FOLD, KEY, LABEL, SPLIT, TEST, TRAIN

TEST_FRACTION = 0.2
SAMPLE_FRACTION = 0.1
FOLD_COUNT = 5

SUBSET = "subset"
SAMPLE = "sample"
REST = "rest"
_HOLDOUT = "holdout"


def ensure_key(rows: DataFrame) -> DataFrame:
    """Add a content hash as the transaction ID if the key column is missing."""
    if KEY in (name.lower() for name in rows.columns):
        return rows
    return rows.withColumn(KEY, fingerprint(business_columns(rows)))


def split_randomly(
    rows: DataFrame, test_share: float = TEST_FRACTION, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Add ``split`` without a shuffle. Each transaction's assignment is independent of the other rows."""
    return rows.withColumn(
        SPLIT, when(uniform_draw("split", seed) < test_share, TEST).otherwise(TRAIN)
    )


def split_stratified(
    rows: DataFrame,
    label: str = LABEL,
    test_share: float = TEST_FRACTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Hold out an exact fraction of each class. Adds ``split``, ``class_rows`` and ``class_test_rows``."""
    return (
        _rank_in_class(rows, label, _HOLDOUT, seed)
        .withColumn(
            "class_test_rows", _fraction_to_count(col("class_rows"), test_share)
        )
        .withColumn(
            SPLIT,
            when(col("class_rank") <= col("class_test_rows"), TEST).otherwise(TRAIN),
        )
        .drop("class_rank")
    )


def sample_stratified(
    rows: DataFrame,
    label: str = LABEL,
    test_share: float = TEST_FRACTION,
    sample_share: float = SAMPLE_FRACTION,
    min_rows: int = FOLD_COUNT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Split each class into ``test``, ``sample`` and ``rest``. Adds ``subset`` and ``class_sample_rows``.

    The test rows match ``split_stratified``. The sample is a fraction of the remaining rows, with at least
    ``min_rows`` where available so that every fold can contain the class. Both subsets use the same ranking.
    """
    test_count = _fraction_to_count(col("class_rows"), test_share)
    train_count = col("class_rows") - test_count
    sample_count = greatest(
        _fraction_to_count(train_count, sample_share), least(train_count, lit(min_rows))
    )
    rank = col("class_rank")
    subset = (
        when(rank <= test_count, TEST)
        .when(rank <= test_count + sample_count, SAMPLE)
        .otherwise(REST)
    )
    return (
        _rank_in_class(rows, label, _HOLDOUT, seed)
        .withColumns({SUBSET: subset, "class_sample_rows": sample_count})
        .drop("class_rank", "class_rows")
    )


def select_sample_rows(
    rows: DataFrame,
    label: str,
    test_share: float,
    sample_share: float,
    min_rows: int,
    seed: int,
) -> DataFrame:
    """Return the rows that ``sample_stratified`` assigns to the sample.

    The sample is a contiguous range of each class's random order. Its bounds are computed from IDs and labels
    alone, so the wide rows are only filtered and never shuffled.
    """
    sort_key = struct(uniform_draw(_HOLDOUT, seed), KEY)
    subsets_df = sample_stratified(
        rows.select(KEY, label), label, test_share, sample_share, min_rows, seed
    )
    sample_df = subsets_df.filter(col(SUBSET) == SAMPLE)
    bounds_df = sample_df.groupBy(label).agg(
        F.min(sort_key).alias("_from"), F.max(sort_key).alias("_to")
    )
    return (
        join_lookup(rows, bounds_df, [label])
        .filter(sort_key.between(col("_from"), col("_to")))
        .select(*rows.columns)
    )


def assign_folds(
    rows: DataFrame,
    label: str = LABEL,
    folds: int = FOLD_COUNT,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Assign stratified folds whose sizes differ by at most one per class. Adds ``fold`` and ``class_rows``."""
    fold = ((col("class_rank") - 1) % folds).cast("int")
    return (
        _rank_in_class(rows, label, "fold", seed)
        .withColumn(FOLD, fold)
        .drop("class_rank")
    )


def _rank_in_class(rows: DataFrame, label: str, salt: str, seed: int) -> DataFrame:
    """Add ``class_rank``, a random 1-based rank within the class, and the class size ``class_rows``.

    The random values are uniform, so equal-width buckets are balanced without scanning the data.
    """
    randomized_df = rows.withColumns(
        {"_draw": uniform_draw(salt, seed), "_one": lit(1)}
    )
    bucketed_df = randomized_df.withColumn(
        BUCKET, floor(col("_draw") * bucket_count(rows.sparkSession))
    )
    return running_totals(bucketed_df, ["_draw", KEY], ["_one"], [label]).select(
        *rows.columns,
        col("_one_so_far").alias("class_rank"),
        col("_one_total").alias("class_rows"),
    )


def _fraction_to_count(count: Column, fraction: float) -> Column:
    """Compute floor(fraction * count + 0.5) in integer arithmetic to avoid floating-point error at halves."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, got {fraction}")
    numerator, denominator = (
        Fraction(fraction).limit_denominator(1_000_000).as_integer_ratio()
    )
    return call_function(
        "div", count * (2 * numerator) + denominator, lit(2 * denominator)
    )
