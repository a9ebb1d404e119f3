"""Staging loads: cleanse, type, quarantine and append new staged rows to the cleansed tables."""

from __future__ import annotations

from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldmeld.operators.cleanse import (
    check_unique_ids,
    cleanse,
    conform,
    delta_rows,
    high_water_marks,
    split_quarantine,
)
from goldmeld.plans.config import PIVOT_YEAR
from goldmeld.presets import CUSTOMER, PRODUCT, SALES, SUPPLIER
from goldmeld.sources.landing import REGISTER, LandedFile, read_landing
from goldmeld.sources.staging import read_staging
from goldmeld.sources.store import TableStore
from goldmeld.spec import EntitySpec


def load_entity(
    store: TableStore,
    staged: DataFrame,
    entity: EntitySpec,
    pivot_year: int = PIVOT_YEAR,
    late_rows: bool = False,
    part_by: str | None = None,
) -> DataFrame:
    """Load new staged rows into ``entity.name``.

    New are the rows above the target's high-water marks, which suits a folder that
    is read again as a whole.  With ``late_rows``, as for a stream that delivers each
    file once, all rows are new whose id was neither loaded nor quarantined before,
    however old they are; a replayed file adds nothing.

    Rows are cleansed and typed in one projection.  Rows with a NULL business key
    or a value over its limit go to ``<entity>_quarantine`` with the constraints
    they break; the rest are appended with ``mdm_complete = false``.  A repeated
    id, inside the batch or against the target, fails the load before anything is
    written.  ``part_by`` lays the table out in parts by that column.  Returns the rows
    appended by this load.
    """
    target = store.read(entity.name)
    quarantine = f"{entity.name}_quarantine"
    if late_rows:
        batch = staged
        for seen in (target, store.read(quarantine)):
            batch = batch if seen is None else batch.join(seen.select("id"), "id", "left_anti")
    else:
        batch = delta_rows(staged, high_water_marks(target))
        seen = store.read(quarantine)
        if seen is not None:
            # Quarantined rows don't raise the marks, so they come again with every load.
            # A corrected row has a newer stamp.
            known = seen.select(F.col("id").alias("_id"), F.col("updated_date").alias("_updated"))
            same = (F.col("id") == F.col("_id")) & F.col("updated_date").eqNullSafe(F.col("_updated"))
            batch = batch.join(known, same, "left_anti")
    # Cleansed once and kept (spilling to disk if needed) for the id check and
    # both outputs; a lost block is recomputed from the staged files.
    flagged = cleanse(batch, entity).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        check_unique_ids(flagged, target)
        loadable, quarantined = split_quarantine(flagged, entity)
        loaded = conform(loadable, entity, pivot_year).withColumn("mdm_complete", F.lit(False))
        with store.together():
            store.append(quarantine, quarantined)
            store.append(entity.name, loaded, part_by)
    finally:
        flagged.unpersist()
    return store.last_segment(entity.name)


def land_files(
    store: TableStore, entity: EntitySpec, files: list[LandedFile], pivot_year: int = PIVOT_YEAR
) -> DataFrame:
    """Load newly landed CSV files, in landing order, into ``entity.name``.

    Files that were taken before add nothing, and a file with another number of columns
    is rejected as a whole; see ``goldmeld.sources.landing``.  Late files count, however
    old their rows are.  Returns the register rows of these files.
    """
    rows, register = read_landing(store, entity, files)
    if rows is not None:
        load_entity(store, rows, entity, pivot_year, late_rows=True)
    store.append(REGISTER, register)
    return store.last_segment(REGISTER)


def loaded_values(store: TableStore, entities: list[EntitySpec]) -> DataFrame:
    """All loaded rows of several entities in one form: ``table_name, id, created_date``
    and the business columns as text, in table order."""
    parts = [
        store.read(e.name).select(
            F.lit(e.name).alias("table_name"), "id", "created_date",
            F.array(*[F.col(c).cast("string") for c in e.columns]).alias("values"),
        )
        for e in entities
    ]
    return reduce(DataFrame.unionByName, parts)


def _load_query(spark: SparkSession, folder: str, entity: EntitySpec) -> DataFrame:
    store = TableStore.fresh(spark, f"{entity.name}-load")
    load_entity(store, read_staging(spark, folder, entity), entity)
    return store.read(entity.name)


def customer_staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed customer table after loading every staged customer into an empty target."""
    return _load_query(spark, folder, CUSTOMER)


def sales_staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed, typed sales table after loading every staged sale into an empty target."""
    return _load_query(spark, folder, SALES)


def product_staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed, typed product table after loading every staged product into an empty target."""
    return _load_query(spark, folder, PRODUCT)


def supplier_staging_load(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed supplier table after loading every staged supplier into an empty target."""
    return _load_query(spark, folder, SUPPLIER)


def loaded_rows(staged: DataFrame, entity: EntitySpec, pivot_year: int = PIVOT_YEAR) -> DataFrame:
    """What a load into an empty target appends, without writing: cleansed, typed,
    quarantine breakers removed."""
    loadable, _ = split_quarantine(cleanse(staged, entity), entity)
    return conform(loadable, entity, pivot_year).withColumn("mdm_complete", F.lit(False))


def marks_report(targets: dict[str, DataFrame]) -> DataFrame:
    """High-water marks of several cleansed tables: ``table_name, max_created, max_updated``."""
    from goldmeld.operators.cleanse import marks_frame

    parts = [marks_frame(df).select(F.lit(name).alias("table_name"), "*") for name, df in targets.items()]
    return reduce(DataFrame.unionByName, parts)
