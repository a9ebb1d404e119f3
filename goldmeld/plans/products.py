"""Product and supplier deduplication with the customer operators, and relinking
sales to golden products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldmeld.operators.match import initial_matches
from goldmeld.operators.relink import key_to_master
from goldmeld.operators.survive import PENDING, crosswalk, merge_matches
from goldmeld.plans.config import AS_OF
from goldmeld.plans.loads import loaded_rows
from goldmeld.presets import PRODUCT, PRODUCT_MATCH, SALES, SUPPLIER, SUPPLIER_MATCH
from goldmeld.sources.staging import read_staging
from goldmeld.spec import MatchSpec
from goldmeld.sources.store import materialize


def dedup_masters(records: DataFrame, spec: MatchSpec, as_of=AS_OF) -> DataFrame:
    """Match ``records`` with the spec's rules and merge every match into golden
    records; unmatched records become masters of their own."""
    ledger = initial_matches(records, spec).withColumn("status", F.lit(PENDING)).transform(materialize)
    masters = merge_matches(ledger, records, None, spec, as_of)
    return masters.select(
        "master_id", "reference_id", "merged_ids", "merged_with_rules", *spec.attribute_names,
        "source_system", "created_date", "updated_date",
    )


def with_supplier_keys(products: DataFrame, suppliers: DataFrame) -> DataFrame:
    """``products`` plus ``supplier_key``: the golden supplier that holds the product's
    supplier, or the supplier id itself where no supplier record has it."""
    masters = dedup_masters(suppliers, SUPPLIER_MATCH)
    golden = key_to_master(suppliers, crosswalk(masters), key="supplier_id").select(
        "supplier_id", F.concat(F.lit("golden "), F.col("master_id").cast("string")).alias("_golden")
    )
    return (
        products.join(golden, "supplier_id", "left")
        .withColumn("supplier_key", F.coalesce("_golden", "supplier_id"))
        .drop("_golden")
    )


def loaded_products(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed products with the keys of their golden suppliers."""
    suppliers = loaded_rows(read_staging(spark, folder, SUPPLIER), SUPPLIER)
    products = loaded_rows(read_staging(spark, folder, PRODUCT), PRODUCT)
    return with_supplier_keys(products, suppliers).transform(materialize)


def product_dedup_masters(spark: SparkSession, folder: str) -> DataFrame:
    """Golden products: re-sent keys and copies under new keys merged."""
    return dedup_masters(loaded_products(spark, folder), PRODUCT_MATCH)


def supplier_dedup_masters(spark: SparkSession, folder: str) -> DataFrame:
    """Golden suppliers: re-sent keys and copies under new keys merged."""
    return dedup_masters(loaded_rows(read_staging(spark, folder, SUPPLIER), SUPPLIER), SUPPLIER_MATCH)


def sales_relink_to_products(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed sales re-pointed at golden products; sales of unknown products are dropped."""
    products = loaded_products(spark, folder)
    masters = dedup_masters(products, PRODUCT_MATCH)
    keys = key_to_master(products, crosswalk(masters), key="product_id")
    sales = loaded_rows(read_staging(spark, folder, SALES), SALES)
    reached = keys.where(F.col("master_id").isNotNull()).select(
        "product_id", F.col("master_id").alias("product_master_id")
    )
    return sales.join(reached, "product_id").select(
        "id", "transaction_id", "customer_id", "product_master_id", "transaction_date", "quantity",
        "total_amount", "currency", "payment_method", "created_date", "updated_date",
    )
