"""Data governance: model and column metadata, PII masking, data catalogues and retention policies."""

from collections.abc import Mapping
from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField

from shelfcast.functions.dates import utc_midnight
from shelfcast.functions.markdown import format_markdown_table
from shelfcast.functions.text import surrogate_key
from shelfcast.operators.frames import create_literal_df, count_rows_by_table, union_all
from shelfcast.operators.privacy import PersonalDataError, assert_no_pii
from shelfcast.plans.descriptions import (
    MODEL_DESCRIPTIONS,
    describe_column,
    describe_transformation,
)
from shelfcast.plans.staging import SOURCE_BY_MODEL, get_silver_name
from shelfcast.sources.shop import Shop

# PII category by column name. PII columns are classified as confidential (C3); all others are internal (C2).
PII_CATEGORIES = {
    "customer_id": "identifier",
    "customer_key": "identifier",
    "tracking_number": "identifier",
    "email": "contact",
    "first_name": "contact",
    "last_name": "contact",
    "question": "behavioral",
}

# dim_customer already contains customer_id, so its surrogate key exposes no additional PII.
_PII_EXEMPT_COLUMNS = {("dim_customer", "customer_key")}

# Allocated amounts and their totals are doubles, but are tagged as financial like the decimal columns.
_ALLOCATED_AMOUNT_COLUMNS = (
    "discount",
    "shipping_cost",
    "total_discount",
    "total_shipping",
)

# (PII level, retention period in days) for each model linked to individuals.
PII_MODEL_POLICIES = {
    "stg_customers": ("direct", 1825),
    "stg_orders": ("indirect", 1825),
    "stg_order_items": ("indirect", 1825),
    "stg_shipments": ("indirect", 1825),
    "stg_marketing_events": ("indirect", 1095),
    "stg_rag_conversations": ("indirect", 1095),
    "dim_customer": ("indirect", 1825),
    "fact_sales": ("indirect", 1825),
}
DEFAULT_MODEL_POLICY = ("none", 3650)

# fact_sales references customers only by a hashed key, so the model is classified as internal, not confidential.
CONFIDENTIAL_MODELS = PII_MODEL_POLICIES.keys() - {"fact_sales"}

# These PII columns are hashed so that they remain usable as join keys. All other PII columns are masked.
PSEUDONYMISED_COLUMNS = ("customer_id",)
MASK = "***"

# Lineage of each gold model. Silver models derive from their source table.
GOLD_SOURCES = {
    "dim_customer": ["customers"],
    "dim_product": ["categories", "products"],
    "dim_date": ["generated"],
    "dim_channel": ["shop_orders"],
    "dim_calendar_event": ["calendar_events"],
    "fact_sales": ["order_items", "shop_orders"],
    "v_daily_revenue": ["dim_date", "fact_sales"],
    "v_sales_by_calendar_event": ["dim_calendar_event", "dim_date", "fact_sales"],
    "v_top_products": ["dim_product", "fact_sales"],
}

# Field names and types of the column and model catalogues.
_COLUMN_CATALOGUE_FIELDS = {
    "pii": "boolean",
    "pii_category": "string",
    "classification": "string",
    "pii_level": "string",
    "retention_days": "int",
    "description": "string",
    "transformation": "string",
    "update_frequency": "string",
}
_MODEL_CATALOGUE_FIELDS = {
    "layer": "string",
    "model": "string",
    "classification": "string",
    "pii_level": "string",
    "retention_days": "int",
    "update_frequency": "string",
    "source_systems": "array<string>",
    "n_columns": "int",
    "n_pii_columns": "int",
    "owner_role": "string",
    "steward_role": "string",
    "description": "string",
}


class Roles(NamedTuple):
    """Role titles of the warehouse's data owner and data steward. Never use personal names."""

    owner: str = "Data owner"
    steward: str = "Data steward"


def build_model_tags(model: str, roles: Roles) -> dict:
    pii_level, retention_days = PII_MODEL_POLICIES.get(model, DEFAULT_MODEL_POLICY)
    is_gold = model in GOLD_SOURCES
    return {
        "layer": "gold" if is_gold else "silver",
        "model_classification": "C3" if model in CONFIDENTIAL_MODELS else "C2",
        "pii_level": pii_level,
        "retention_days": retention_days,
        "update_frequency": "static" if model == "dim_date" else "micro_batch_10min",
        "owner_role": roles.owner,
        "steward_role": roles.steward,
        "source_systems": GOLD_SOURCES[model] if is_gold else [SOURCE_BY_MODEL[model]],
        "model_description": MODEL_DESCRIPTIONS[model],
    }


def build_column_tags(model: str, field: StructField) -> dict:
    is_pii = (
        field.name in PII_CATEGORIES and (model, field.name) not in _PII_EXEMPT_COLUMNS
    )
    is_financial = (
        isinstance(field.dataType, DecimalType)
        or field.name in _ALLOCATED_AMOUNT_COLUMNS
    )
    return {
        "pii": is_pii,
        "pii_category": (
            PII_CATEGORIES[field.name]
            if is_pii
            else "financial" if is_financial else "none"
        ),
        "classification": "C3" if is_pii else "C2",
        "description": describe_column(model, field.name),
        "transformation": describe_transformation(model, field.name),
    }


def with_tags(df: DataFrame, model: str, roles: Roles = Roles()) -> DataFrame:
    """Attach model and column tags to each column as metadata, which Spark stores in every Parquet file."""
    model_tags = build_model_tags(model, roles)
    return df.select(
        *(
            F.col(f.name).alias(
                f.name, metadata=model_tags | build_column_tags(model, f)
            )
            for f in df.schema
        )
    )


def get_pii_columns(tagged: DataFrame) -> list[str]:
    return [field.name for field in tagged.schema if field.metadata.get("pii")]


def protected(tagged: DataFrame) -> DataFrame:
    """Return a copy for analysts with every PII-tagged column hashed or masked. Nulls are preserved."""

    def mask_or_hash(name: str) -> Column:
        value = (
            surrogate_key(name)
            if name in PSEUDONYMISED_COLUMNS
            else F.when(F.isnotnull(name), MASK)
        )
        return value.alias(name, metadata=tagged.schema[name].metadata)

    return tagged.select(
        *(
            mask_or_hash(name) if name in get_pii_columns(tagged) else name
            for name in tagged.columns
        )
    )


def build_masking_report(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row ID, customer ID and masked columns for each row of the `protected` models with PII columns."""

    def build_model_report(name: str, df: DataFrame) -> DataFrame:
        masked_columns = (
            F.when(F.col(column) == MASK, column)
            for column in sorted(get_pii_columns(df))
        )
        return df.select(
            F.lit(name).alias("model"),
            df[0].alias("row_id"),
            F.expr(
                "customer_id"
                if "customer_id" in df.columns
                else "string(NULL) AS customer_id"
            ),
            F.array_compact(F.array(*masked_columns)).alias("masked_columns"),
        )

    return union_all(
        build_model_report(name, df)
        for name, df in models.items()
        if get_pii_columns(df)
    )


def build_column_catalogue(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of the tagged models, with its tags and its model's row count."""
    row_counts = count_rows_by_table(models, "model")
    entries = create_literal_df(
        row_counts.sparkSession,
        [
            (name, f.name, *map(f.metadata.get, _COLUMN_CATALOGUE_FIELDS))
            for name, df in models.items()
            for f in df.schema
        ],
        f"model string, column_name string, {_to_ddl(_COLUMN_CATALOGUE_FIELDS)}",
    )
    text_columns = ["description", "transformation", "update_frequency"]
    return entries.join(row_counts, "model").selectExpr(
        f"* EXCEPT ({', '.join(text_columns)})", *text_columns
    )


def build_model_catalogue(models: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per tagged model with its classification, retention period, lineage and ownership."""
    entries = [_build_model_entry(name, df).values() for name, df in models.items()]
    return create_literal_df(
        next(iter(models.values())).sparkSession,
        entries,
        _to_ddl(_MODEL_CATALOGUE_FIELDS),
    )


def render_catalogue_markdown(models: Mapping[str, DataFrame]) -> str:
    """Render the catalogue as Markdown: a summary sorted by layer and name, then each model with its columns."""
    entries = [_build_model_entry(name, df) for name, df in models.items()]
    entries.sort(key=lambda entry: (entry["layer"] or "", entry["model"]))
    summary_keys = [
        "layer",
        "model",
        "classification",
        "pii_level",
        "retention_days",
        "update_frequency",
    ]
    sections = [
        "# Data asset catalogue",
        format_markdown_table(
            summary_keys, ([*map(entry.get, summary_keys)] for entry in entries)
        ),
    ]
    provenance_keys = ["source_systems", "owner_role", "steward_role"]
    tag_keys = ["classification", "description", "transformation"]
    for entry in entries:
        schema = models[entry["model"]].schema
        column_rows = (
            [
                field.name,
                field.dataType.simpleString(),
                *map(field.metadata.get, tag_keys),
            ]
            for field in schema
        )
        sections += [
            f"## {entry['model']}",
            entry["description"] or "This table carries no tags.",
            format_markdown_table(
                provenance_keys, [[*map(entry.get, provenance_keys)]]
            ),
            format_markdown_table(["column", "type", *tag_keys], column_rows),
        ]
    return "\n\n".join(sections) + "\n"


def _build_model_entry(name: str, df: DataFrame) -> dict:
    tags = df.schema[0].metadata
    model_fields = {
        "model": name,
        "classification": tags.get("model_classification"),
        "description": tags.get("model_description"),
        "n_columns": len(df.columns),
        "n_pii_columns": len(get_pii_columns(df)),
    }
    return {
        column: (tags | model_fields).get(column) for column in _MODEL_CATALOGUE_FIELDS
    }


def _to_ddl(column_types: Mapping[str, str]) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in column_types.items())


def build_pii_guard_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Run `assert_no_pii` on each table and report which tables pass and which are rejected."""
    spark = next(iter(tables.values())).sparkSession
    passed, rejected = {}, []
    for name, df in tables.items():
        try:
            passed[name] = assert_no_pii(df)
        except PersonalDataError as error:
            rejected.append((name, error.columns, False, 0))
    report = create_literal_df(
        spark,
        rejected,
        "table_name string, banned_columns array<string>, allowed boolean, rows_passed bigint",
    )
    if not passed:
        return report
    return report.union(
        count_rows_by_table(passed).selectExpr(
            "table_name", "array()", "true", "row_count"
        )
    )


def retained_rows(shop: Shop, as_of: date) -> dict[str, DataFrame]:
    """Return the rows still within their retention period for each table linked to individuals.

    Order items and shipments expire with their order. An expired customer is retained as long as a
    retained row references it.
    """

    def is_expired(table: str, column: str) -> Column:
        _, retention_days = PII_MODEL_POLICIES[get_silver_name(table)]
        return F.col(column) < utc_midnight(as_of - timedelta(retention_days))

    timestamp_columns = {
        "shop_orders": "order_date",
        "marketing_events": "event_timestamp",
        "rag_conversations": "conversation_timestamp",
    }
    retained = {
        table: shop[table].filter(~is_expired(table, column))
        for table, column in timestamp_columns.items()
    }
    active_customer_ids = union_all(
        df.select("customer_id") for df in retained.values()
    ).distinct()
    is_customer_expired = is_expired("customers", "updated_at")
    retained["customers"] = (
        shop["customers"]
        .filter(~is_customer_expired)
        .unionByName(
            shop["customers"]
            .filter(is_customer_expired)
            .join(active_customer_ids, "customer_id", "left_semi")
        )
    )
    expired_orders = shop["shop_orders"].filter(is_expired("shop_orders", "order_date"))
    for table in ("order_items", "shipments"):
        df = shop[table]
        retained[table] = df.join(expired_orders, "order_id", "left_anti").select(
            df.columns
        )
    return retained
