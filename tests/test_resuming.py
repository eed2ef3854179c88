from pyspark.sql import functions as F
from pyspark.sql.functions import col

from playgauge.jobs.features import find_training_anchors
from playgauge.operators.resuming import DAILY_SCHEMA, update_totals_incrementally
from playgauge.sources.folders import materialize
from playgauge.sources.tables import Tables


def test_replay_events_are_filtered_without_shuffle_and_materialized_with_pruned_columns(
    spark, awkward
):
    session, materializations = spark.newSession(), []
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    tables = Tables(session, awkward.folder)
    day = col("client_time").cast("date").alias("day")
    events_df = tables["train_events"].select("*", day)
    anchors_df = materialize(find_training_anchors(tables).select("*", day))

    def materialize_spy(df):
        if "seq" in df.columns:
            materializations.append(
                (df.columns, df._jdf.queryExecution().executedPlan().toString())
            )
        return materialize(df)

    first_days_df = events_df.groupBy("installation_id").agg(F.min("day").alias("day"))
    daily_df = session.createDataFrame([], DAILY_SCHEMA).limit(0)
    totals_df, summaries_df = update_totals_incrementally(
        events_df,
        daily_df,
        anchors_df,
        first_days_df,
        tables["media_catalog"],
        materialize_spy,
    )
    ((columns, plan),) = materializations
    assert "hashpartitioning" not in plan and "event_id" not in columns
    assert (
        totals_df.count() == anchors_df.count()
        and summaries_df.agg(F.sum("rows")).first()[0] == events_df.count()
    )
