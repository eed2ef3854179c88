"""Count features: sessions by type and title, events by code and event type, and assessments started."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    lower,
    map_from_entries,
    posexplode,
    replace,
    struct,
    transform,
    when,
)

from playgauge.functions.features import COUNTS_COL
from playgauge.functions.values import constant, map_to_dense_array
from playgauge.operators.anchors import flag_start_markers
from playgauge.operators.rows import collect_bounded
from playgauge.operators.slicing import SLICE

# Count features depend only on these columns, so events can be pre-aggregated on this key.
EVENT_COUNT_KEY = [
    "installation_id",
    "game_session",
    "title",
    "media_type",
    "event_id",
    "event_code",
]

MAX_FEATURES = 20_000


def compute_count_deltas(
    event_counts: DataFrame,
    rules: DataFrame,
    sessions_only: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Compute the increment of each count feature in each segment of an installation's history.

    ``event_counts`` has the ``EVENT_COUNT_KEY`` columns, an ordered ``segment`` and a ``rows`` count. The result
    has ``installation_id``, ``segment``, ``name`` and the delta ``step``; deltas with the same name are additive.
    With ``sessions_only``, only sessions by type and title are counted, so no event columns are required. With
    ``tasks``, each ``slice`` is pre-aggregated locally, and the results are merged in that many partitions.
    """

    def row_count_entry(family: str, key: Column) -> Column:
        return _count_entry_struct(family, key, lit(""), col("segment"))

    def distinct_count_entry(distinct_on: Column, family: str, key: Column) -> Column:
        return _count_entry_struct(family, key, distinct_on, lit(None))

    session = col("game_session")
    code = col("event_code")
    entries = [
        distinct_count_entry(session, "type", col("media_type")),
        distinct_count_entry(session, "title", col("title")),
    ]
    if not sessions_only:
        event_counts = flag_start_markers(event_counts, rules)
        entries += [
            distinct_count_entry(lit(""), "code seen", code),
            row_count_entry("code", code),
            row_count_entry("event type", col("event_id")),
            row_count_entry("begun", when(col("is_marker"), col("title"))),
        ]
    family, key = col("family"), col("key")
    feature_name = (
        when(family == "type", concat(lower(key), lit("_ct")))
        .when(
            family == "title",
            concat(replace(lower(key), lit(" "), lit("_")), lit("_ct")),
        )
        .when(family == "code seen", concat(lit("non_zero_event_"), key, lit("_ct")))
        .when(family == "code", concat(lit("event_"), key, lit("_ct")))
        .when(family == "event type", concat(lit("eid_"), key, lit("_ct")))
        .otherwise(key)
    )
    delta = when(col("counted_in").isNull(), 1).otherwise(col("rows"))
    group_cols = ["installation_id", "family", "key", "witness", "counted_in"]
    agg_exprs = [F.min("segment").alias("segment"), F.sum("rows").alias("rows")]
    passthrough_cols = [
        "installation_id",
        "segment",
        "rows",
        *([SLICE] if tasks else []),
    ]
    entries_df = event_counts.select(*passthrough_cols, inline(array(*entries))).filter(
        key.isNotNull()
    )
    if tasks:
        entries_df = (
            entries_df.groupBy(SLICE, *group_cols)
            .agg(*agg_exprs)
            .repartition(tasks, *group_cols)
        )
    deltas = entries_df.groupBy(*group_cols).agg(*agg_exprs)
    return deltas.select(
        "installation_id", "segment", feature_name.alias("name"), delta.alias("step")
    )


def _count_entry_struct(
    family: str, key: Column, distinct_on: Column, segment: Column
) -> Column:
    return struct(
        lit(family).alias("family"),
        key.cast("string").alias("key"),
        distinct_on.alias("witness"),
        segment.cast("long").alias("counted_in"),
    )


def collect_counts_map(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``(name, value)`` rows into one ``counts`` map per key, with at most one entry per feature."""
    return counts.groupBy(*keys).agg(
        map_from_entries(collect_list(struct("name", "value"))).alias(COUNTS_COL)
    )


def build_vocabulary(counts: DataFrame, max_features: int = MAX_FEATURES) -> list[str]:
    """Return the sorted distinct ``name`` values. Each becomes a column, so exceeding ``max_features`` raises."""
    names = collect_bounded(
        counts.select("name").distinct(), max_features, "count features"
    )
    return sorted(row["name"] for row in names)


def counts_to_dense_array(vocabulary: Sequence[str]) -> Column:
    """Convert the ``counts`` map to an array in vocabulary order; missing names get 0, unknown ones are dropped."""
    return transform(
        map_to_dense_array(col(COUNTS_COL), vocabulary),
        lambda count: coalesce(count, lit(0)),
    )


def align_counts(
    features: DataFrame, keys: Sequence[str], vocabulary: Sequence[str]
) -> DataFrame:
    """Return one ``(name, value)`` row per key and vocabulary name, including zero counts."""
    feature_name = constant(list(vocabulary), "array<string>")[col("index")]
    return features.select(
        *keys, posexplode(counts_to_dense_array(vocabulary)).alias("index", "value")
    ).select(*keys, feature_name.alias("name"), "value")
