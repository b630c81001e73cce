"""Streaming admission KPIs, where a correction retracts the record it supersedes.

KPIs are stored as running sums, and Spark's streaming state tracks the contribution of each
programme and institution. A micro-batch updates only the state for its own keys and emits the delta
between their current and previous contributions.
"""

from collections.abc import Iterator, Mapping, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from cursus.functions.means import fraction, round_mean
from cursus.model.feeds import ADMISSIONS
from cursus.operators.joins import estimate_size_in_bytes
from cursus.operators.projection import union_by_name
from cursus.plans import admission_rows
from cursus.sources.store import Snapshot, Store, StoredTable
from cursus.sources.tables import Source, open_tables
from cursus.sources.warehouse import campaign_years
from cursus.streaming import sink
from cursus.streaming.replay import DEFAULT_BATCHES, replay

KPI_COLUMNS = ("n_programmes", "n_institutions", "total_applications", "total_admitted")
MIN_STATE_GROUPS = 64
FEED_BYTES_PER_STATE_GROUP = 16 * 2**10

_SUM_COLUMNS = [*KPI_COLUMNS, "rate_hundredths", "n_rates"]
_KEY = ["year", "key"]
_TYPES = {"year": "int", "key": "string"} | dict.fromkeys(
    ("row_id", *_SUM_COLUMNS), "bigint"
)
_STATE_GROUPS_MARKER = "state_groups:admission_kpis"


def start_admission_kpis(
    feed: DataFrame,
    years: Sequence[int],
    store: Store,
    every: str | None = None,
    state_groups: int = 2**16,
) -> StreamingQuery:
    """Publish ``admission_kpi`` for the given campaign years after every micro-batch.

    Keys are hashed into ``state_groups`` buckets. Each bucket is loaded in full, so aim for a few
    hundred programmes per bucket. The bucket count is fixed for the store on the first run.
    """
    state_groups = store.snapshot().marks.get(_STATE_GROUPS_MARKER, state_groups)
    contributions_df = _compute_contributions(admission_rows.accepted(feed, years))
    deltas_df = (
        # Deduplicate within each task before the shuffle so that hot keys do not skew a group.
        contributions_df.mapInPandas(
            lambda batches: map(_keep_latest_per_key, batches), contributions_df.schema
        )
        .withColumn("group", F.pmod(F.xxhash64(*_KEY), state_groups))
        .groupBy("group")
        .applyInPandasWithState(
            _emit_kpi_deltas,
            contributions_df.select("year", *_SUM_COLUMNS).schema,
            ", ".join(
                f"{name} array<{data_type}>" for name, data_type in _TYPES.items()
            ),
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )

    def process_batch(
        batch_df: DataFrame, state: Snapshot
    ) -> Mapping[str, StoredTable]:
        combined_df = (
            union_by_name([batch_df, state["admission_kpi"]])
            if "admission_kpi" in state
            else batch_df
        )
        return {"admission_kpi": store.write(_aggregate_kpis(combined_df))}

    marks = {_STATE_GROUPS_MARKER: state_groups}
    return sink.start(
        deltas_df, store, "admission_kpis", process_batch, every=every, marks=marks
    )


def stream_admission_kpis(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream the admission feed and return the KPIs for each campaign year in it."""
    tables = open_tables(spark, source)
    store = Store(spark, output)
    n_groups = (
        estimate_size_in_bytes(tables[ADMISSIONS.table]) // FEED_BYTES_PER_STATE_GROUP
    )
    query = start_admission_kpis(
        replay(tables, ADMISSIONS, store, batches),
        campaign_years(tables),
        store,
        state_groups=min(max(n_groups, MIN_STATE_GROUPS), 2**40),
    )
    return sink.await_and_compact(query, store)["admission_kpi"].select(
        "year", *KPI_COLUMNS, "avg_access_rate"
    )


def _compute_contributions(accepted_df: DataFrame) -> DataFrame:
    """Expand each row into its programme-level and institution-level KPI contributions.

    A contribution counts only while its row is the latest for that key.
    """

    def build_contribution(key: Column, **measures: Column) -> Column:
        measure_cols = (
            F.zeroifnull(measures.get(n, F.lit(0))).cast("bigint").alias(n)
            for n in _SUM_COLUMNS
        )
        return F.struct("year", key.alias("key"), "row_id", *measure_cols)

    programme_contribution = build_contribution(
        F.concat_ws(":", "code", "label"),
        n_programmes=F.lit(1),
        total_applications=F.col("applications"),
        total_admitted=F.col("admitted"),
        rate_hundredths=F.col("access_rate") * 100,
        n_rates=F.isnotnull("access_rate").cast("int"),
    )
    institution_contribution = build_contribution(
        F.col("code"), n_institutions=F.lit(1)
    )
    return accepted_df.select(
        F.inline(F.array(programme_contribution, institution_contribution))
    )


def _keep_latest_per_key(shares: pd.DataFrame) -> pd.DataFrame:
    return shares.sort_values("row_id", ascending=False, kind="stable").drop_duplicates(
        _KEY
    )


def _emit_kpi_deltas(
    group: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    previous = (
        pd.DataFrame(dict(zip(_TYPES, state.get, strict=True)))
        if state.exists
        else None
    )
    current = previous
    for batch in batches:
        current = _keep_latest_per_key(pd.concat([current, batch[list(_TYPES)]]))
    state.update(tuple(current[name].tolist() for name in _TYPES))
    delta = current.groupby("year")[_SUM_COLUMNS].sum()
    if previous is not None:
        delta -= (
            previous.groupby("year")[_SUM_COLUMNS]
            .sum()
            .reindex(delta.index, fill_value=0)
        )
    yield delta.reset_index()


def _aggregate_kpis(df: DataFrame) -> DataFrame:
    totals_df = df.groupBy("year").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in _SUM_COLUMNS)
    )
    mean = fraction(F.col("rate_hundredths"), F.col("n_rates") * 100)
    return totals_df.withColumn("avg_access_rate", F.zeroifnull(round_mean(mean, 1)))
