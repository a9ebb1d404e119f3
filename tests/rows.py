"""Staged rows made up for tests."""

import datetime as dt

from goldmeld.presets import CUSTOMER, SALES
from goldmeld.sources.staging import staging_schema


def customers(spark, rows):
    """Staged customers made up for a test: id, names, e-mail, birth date, import day."""
    fields = {f.name: f for f in staging_schema(CUSTOMER).fields}
    data = [
        {**dict.fromkeys(fields), "id": i, "customer_id": f"k{i}", "first_name": first, "last_name": last,
         "email_address": email, "date_of_birth": born, "source_system": "CRM",
         "created_date": dt.datetime(2024, 1, day), "updated_date": dt.datetime(2024, 1, day)}
        for i, first, last, email, born, day in rows
    ]
    return spark.createDataFrame([tuple(r[c] for c in fields) for r in data], staging_schema(CUSTOMER))


def sales(spark, rows):
    """Staged sales made up for a test: id, customer key, import day."""
    fields = {f.name: f for f in staging_schema(SALES).fields}
    data = [
        {**dict.fromkeys(fields), "id": i, "transaction_id": f"t{i}", "customer_id": key, "total_amount": f"{i}.50",
         "created_date": dt.datetime(2024, 1, day), "updated_date": dt.datetime(2024, 1, day)}
        for i, key, day in rows
    ]
    return spark.createDataFrame([tuple(r[c] for c in fields) for r in data], staging_schema(SALES))
