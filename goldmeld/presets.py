"""The four staged entities of the orders workload, and the customer match preset."""

from __future__ import annotations

from pyspark.sql.types import BooleanType, DateType, DecimalType, IntegerType

from goldmeld.functions.conform import parse_bool, parse_decimal, parse_int, parse_short_date
from goldmeld.functions.validity import email_is_valid, phone_is_valid
from goldmeld.spec import (
    EntitySpec,
    EqualityRule,
    MatchSpec,
    SimilarityRule,
    Survivorship,
    TypedColumn,
)

_DATE = TypedColumn(DateType(), parse_short_date)
_INT = TypedColumn(IntegerType(), lambda c, _pivot: parse_int(c))
_AMOUNT = TypedColumn(DecimalType(10, 2), lambda c, _pivot: parse_decimal(c))
_BOOL = TypedColumn(BooleanType(), lambda c, _pivot: parse_bool(c))

CUSTOMER = EntitySpec(
    name="customer",
    staging_table="stg_customer",
    columns=(
        "customer_id",
        "first_name",
        "last_name",
        "email_address",
        "phone_number",
        "address",
        "date_of_birth",
        "account_status",
        "country",
        "source_system",
    ),
    key="customer_id",
    # Character limits of the cleansed customer table.
    limits={
        "customer_id": 100,
        "first_name": 160,
        "last_name": 160,
        "email_address": 200,
        "phone_number": 40,
        "address": 400,
        "account_status": 20,
        "country": 100,
        "source_system": 50,
    },
    typed={"date_of_birth": _DATE},
    display_names=(
        "Customer ID",
        "First Name",
        "Last Name",
        "Email Address",
        "Phone Number",
        "Address",
        "Date of Birth",
        "Account Status",
        "Country",
        "Source System",
    ),
)

SALES = EntitySpec(
    name="sales",
    staging_table="stg_sales",
    columns=(
        "transaction_id",
        "customer_id",
        "product_id",
        "transaction_date",
        "quantity",
        "total_amount",
        "currency",
        "payment_method",
    ),
    key="transaction_id",
    # Character limits of the cleansed sales table.
    limits={
        "transaction_id": 100,
        "customer_id": 100,
        "product_id": 100,
        "currency": 20,
        "payment_method": 40,
    },
    typed={"transaction_date": _DATE, "quantity": _INT, "total_amount": _AMOUNT},
)

PRODUCT = EntitySpec(
    name="product",
    staging_table="stg_product",
    columns=(
        "product_id",
        "product_name",
        "category",
        "price",
        "currency",
        "supplier_id",
        "stock_level",
        "discontinued",
    ),
    key="product_id",
    # Character limits of the cleansed product table.
    limits={
        "product_id": 100,
        "supplier_id": 100,
        "category": 100,
        "product_name": 200,
        "currency": 20,
    },
    typed={"price": _AMOUNT, "stock_level": _INT, "discontinued": _BOOL},
)

SUPPLIER = EntitySpec(
    name="supplier",
    staging_table="stg_supplier",
    columns=(
        "supplier_id",
        "supplier_name",
        "contact_name",
        "phone_number",
        "email_address",
        "address",
        "country",
    ),
    key="supplier_id",
    # Character limits of the cleansed supplier table.
    limits={
        "supplier_id": 100,
        "country": 100,
        "supplier_name": 200,
        "contact_name": 200,
        "email_address": 200,
        "phone_number": 40,
        "address": 400,
    },
)

ENTITIES = {e.name: e for e in (CUSTOMER, SALES, PRODUCT, SUPPLIER)}

# Customer match rules: 1 equal names and e-mail; 2 a shared name and a shared
# e-mail or birth date; 3 equal first name and a shared phone or address;
# 4 first and last names both trigram-similar at 0.8.
CUSTOMER_RULES = (
    EqualityRule(1, (("first_name", "last_name", "email_address"),)),
    EqualityRule(
        2,
        (
            ("first_name", "email_address"),
            ("first_name", "date_of_birth"),
            ("last_name", "email_address"),
            ("last_name", "date_of_birth"),
        ),
    ),
    EqualityRule(3, (("first_name", "phone_number"), ("first_name", "address"))),
    SimilarityRule(4, ("first_name", "last_name"), 4, 5),
)

# Customer survivorship: names, status and country only from the trusted CRM
# source; e-mail and phone from CRM or when valid; address and birth date from
# any member that has one.
CUSTOMER_SURVIVORSHIP = (
    Survivorship("first_name", "trusted_source"),
    Survivorship("last_name", "trusted_source"),
    Survivorship("email_address", "trusted_or_valid", email_is_valid),
    Survivorship("phone_number", "trusted_or_valid", phone_is_valid),
    Survivorship("address", "non_null"),
    Survivorship("date_of_birth", "non_null"),
    Survivorship("account_status", "trusted_source"),
    Survivorship("country", "trusted_source"),
)

CUSTOMER_MATCH = MatchSpec(
    entity=CUSTOMER,
    rules=CUSTOMER_RULES,
    attributes=CUSTOMER_SURVIVORSHIP,
)

# Product matching: a re-sent product key, or a copy under a new key with the
# same name, category and supplier, where copies of a supplier count as one
# (``supplier_key``).  The latest record's commercial values win.
PRODUCT_MATCH = MatchSpec(
    entity=PRODUCT,
    rules=(
        EqualityRule(1, (("product_id",),)),
        EqualityRule(2, (("product_name", "category", "supplier_key"),)),
    ),
    attributes=(
        Survivorship("product_id", "non_null"),
        Survivorship("product_name", "non_null"),
        Survivorship("category", "non_null"),
        Survivorship("price", "latest_non_null"),
        Survivorship("currency", "latest_non_null"),
        Survivorship("supplier_id", "latest_non_null"),
        Survivorship("stock_level", "latest_non_null"),
        Survivorship("discontinued", "latest_non_null"),
    ),
)

# Supplier matching: a re-sent supplier key, or a copy under a new key with the
# same name and address or the same name and contact.
SUPPLIER_MATCH = MatchSpec(
    entity=SUPPLIER,
    rules=(
        EqualityRule(1, (("supplier_id",),)),
        EqualityRule(2, (("supplier_name", "address"), ("supplier_name", "contact_name"))),
    ),
    attributes=(
        Survivorship("supplier_id", "non_null"),
        Survivorship("supplier_name", "non_null"),
        Survivorship("contact_name", "non_null"),
        Survivorship("phone_number", "non_null"),
        Survivorship("email_address", "valid", email_is_valid),
        Survivorship("address", "non_null"),
        Survivorship("country", "non_null"),
    ),
)
