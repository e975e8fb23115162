"""Incrementally apply record deletions and register edits to the member indicators, without rereading the database."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, max_by

from monthwise import indicators
from monthwise.functions.labels import citizenship
from monthwise.operators.presence import merge_months, pack_months, unpack_months
from monthwise.operators.skew import narrowed_to
from monthwise.plans.bundle import bundle_figures, publish_tables
from monthwise.registry import job
from monthwise.settings import Settings
from monthwise.sources.inputs import Source, load
from monthwise.sources.members import get_active_records, get_dated_records
from monthwise.storage.bundles import BundleStore
from monthwise.storage.folders import Folder
from monthwise.storage.scratch import materialize, resolve_output_folder
from monthwise.storage.tables import SavedTable
from monthwise.window import DEFAULT_AS_OF, ReportingWindow

_JOB_KEYS = ["member_id", "employer_id"]
_JOB_ROW_KEYS = [*_JOB_KEYS, "age_band", "block"]


def _count_members(
    jobs: DataFrame, register: DataFrame, home_country: str
) -> DataFrame:
    """Count distinct members by `date`, `age_band`, `sex` and `citizenship`. The null band is the all-ages total."""
    banded = jobs.withColumn("age_band", explode(array("age_band", lit(None))))
    labels = register.select(
        "member_id",
        "sex",
        citizenship(col("country"), home_country).alias("citizenship"),
    )
    months = unpack_months(
        merge_months(banded, ["member_id", "age_band"]).join(
            labels, "member_id", "left"
        )
    )
    return months.groupBy("date", "age_band", "sex", "citizenship").agg(
        count("*").alias("n_members")
    )


def _deduplicate_edits(edits: DataFrame) -> DataFrame:
    distinct_edits = materialize(edits.dropna(subset="member_id").distinct())
    (conflicting_id,) = (
        distinct_edits.groupBy("member_id")
        .count()
        .filter("count > 1")
        .agg(F.min("member_id"))
        .first()
    )
    if conflicting_id is not None:
        raise ValueError(
            f"register_edits has differing rows for member {conflicting_id}"
        )
    return distinct_edits


class MemberStore:
    """Stores the active months of each job (member-employer pair), the register, and the derived member counts.

    Each update is a numbered batch. It appends the changed job and register rows, then replaces the small counts
    table, whose properties record the committed batches. Nothing is visible to readers or later updates until that
    final write, so an interrupted update can be retried or abandoned. Concurrent writers are not supported.
    """

    def __init__(self, folder: Folder):
        self._jobs, self._register = (
            SavedTable(folder / name, "batch") for name in ("jobs", "register")
        )
        self._counts = SavedTable(folder / "counts")

    def exists(self) -> bool:
        return self._counts.exists()

    def load(
        self, records: DataFrame, members: DataFrame, settings: Settings = Settings()
    ) -> None:
        """Rebuild the store from all records and the full register. The settings apply until the next load."""
        active_records = get_active_records(
            records, None, settings.statuses, settings.age_bounds
        )
        batch = self._add_batch(
            pack_months(active_records, [*_JOB_KEYS, "age_band"]), members
        )
        stored = (table.read({str(batch)}) for table in (self._jobs, self._register))
        counts = _count_members(*stored, settings.home_country)
        self._counts.replace(
            counts,
            first_batch=batch,
            last_batch=batch,
            home_country=settings.home_country,
        )

    def apply(self, deletions: DataFrame, edits: DataFrame) -> None:
        """Delete records and upsert register rows. This operation is idempotent.

        A deletion removes all records with its `member_id`, `employer_id` and `period_code`; null keys match nothing.
        An edit is a member's new register row. Only affected members are recounted, before and after the change.
        """
        deletion_masks = materialize(
            pack_months(
                get_dated_records(deletions.dropna()), _JOB_KEYS
            ).withColumnRenamed("mask", "gone")
        )
        edits = _deduplicate_edits(edits)
        affected_ids = materialize(
            deletion_masks.select("member_id")
            .union(edits.select("member_id"))
            .distinct()
        )

        stored_jobs = self._current(self._jobs, _JOB_ROW_KEYS, affected_ids)
        jobs = materialize(
            stored_jobs.join(deletion_masks, [*_JOB_KEYS, "block"], "left").fillna(
                {"gone": 0}
            )
        )
        updated_jobs = jobs.select(
            *_JOB_ROW_KEYS,
            expr("mask & ~gone AS mask"),
            expr("(mask & gone) != 0 AS is_changed"),
        )
        register = materialize(
            self._current(self._register, ["member_id"], affected_ids)
        )
        updated_register = register.join(edits, "member_id", "left_anti").unionByName(
            edits
        )

        home_country = self._counts.properties()["home_country"]
        retractions = _count_members(jobs, register, home_country).withColumn(
            "n_members", -col("n_members")
        )
        partial_counts = (
            self._counts.read()
            .unionByName(retractions)
            .unionByName(_count_members(updated_jobs, updated_register, home_country))
        )
        counts = partial_counts.groupBy(*partial_counts.drop("n_members").columns).agg(
            F.sum("n_members").alias("n_members")
        )
        batch = self._add_batch(
            updated_jobs.filter("is_changed").drop("is_changed"),
            edits.subtract(register),
        )
        self._counts.replace(counts.filter("n_members != 0"), last_batch=batch)

    def tables(
        self, lag_factors: DataFrame, employment: DataFrame, window: ReportingWindow
    ) -> dict[str, DataFrame]:
        """Return the three member indicators by name for any run date, using the stored counts instead of records."""
        mature_counts = self._counts.read().filter(
            col("date").between(window.mature.first, window.mature.last)
        )

        def sum_counts_by(segment: str) -> DataFrame:
            segment_counts = mature_counts.filter(
                col("age_band").isNotNull() == lit(segment == "age_band")
            )
            return segment_counts.groupBy("date", segment).agg(
                F.sum("n_members").alias("n_members")
            )

        tables = {
            "market_share": indicators.compute_employment_shares(
                sum_counts_by("sex"), lag_factors, employment, window
            ),
            "foreign_share": indicators.compute_monthly_citizenship_shares(
                sum_counts_by("citizenship")
            ),
            "age_structure": sum_counts_by("age_band"),
        }
        return {
            name: table.sortWithinPartitions("date") for name, table in tables.items()
        }

    def _batches(self) -> range:
        properties = self._counts.properties()
        return range(
            properties.get("first_batch", 1), properties.get("last_batch", 0) + 1
        )

    def _current(
        self, table: SavedTable, keys: Sequence[str], member_ids: DataFrame
    ) -> DataFrame:
        """Return the latest rows for at least the given members. Any extra members are the same for both tables."""
        versions = narrowed_to(
            table.read(set(map(str, self._batches()))), member_ids, ["member_id"]
        )
        value_columns = versions.drop(*keys, "batch").columns
        return versions.groupBy(*keys).agg(
            *(max_by(name, "batch").alias(name) for name in value_columns)
        )

    def _add_batch(self, jobs: DataFrame, register: DataFrame) -> int:
        """Write the next batch and return its number, removing uncommitted batches and those superseded by a load."""
        committed_batches = self._batches()
        for table, df in ((self._jobs, jobs), (self._register, register)):
            stale_partitions = table.partitions() - set(map(str, committed_batches))
            table.replace_partitions(
                df.withColumn("batch", lit(committed_batches.stop)), stale_partitions
            )
        return committed_batches.stop


def _compute_bundle_figures(folder: Folder, source: Source, as_of: date) -> DataFrame:
    lookups = (
        load(folder.spark, source, name) for name in ("lag_factors", "employment")
    )
    tables = MemberStore(folder / "member_store").tables(
        *lookups, ReportingWindow(as_of)
    )
    bundle = publish_tables(BundleStore(folder / "member_indicators"), as_of, tables)
    return bundle_figures(bundle, tables).drop("area_id")


@job
def member_store_load(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Load all records and the register into a store for `member_corrections`, and publish the member indicators."""
    folder = resolve_output_folder(spark, output_dir)
    MemberStore(folder / "member_store").load(
        load(spark, source, "member_months"), load(spark, source, "members")
    )
    return _compute_bundle_figures(folder, source, as_of)


@job
def member_corrections(
    spark: SparkSession,
    source: Source,
    *,
    as_of: date = DEFAULT_AS_OF,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply `record_deletions` and `register_edits` to the stored member indicators, and return their values.

    The result matches a full recompute, so historical counts can decrease and members can change segment.
    `output_dir` must contain the store created by `member_store_load`. The three tables are published together
    under `member_indicators` in that directory.
    """
    folder = resolve_output_folder(spark, output_dir)
    store = MemberStore(folder / "member_store")
    if not store.exists():
        raise FileNotFoundError(
            f"no members have been loaded into {folder.path}; run member_store_load first"
        )
    store.apply(
        load(spark, source, "record_deletions"), load(spark, source, "register_edits")
    )
    return _compute_bundle_figures(folder, source, as_of)
