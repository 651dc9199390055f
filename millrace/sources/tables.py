"""Explicit schemas and column-pruned scans of the warehouse tables.

Every job reads its inputs through :func:`scan_table`, which applies the
declared schema (nothing is inferred from data) and selects only the columns
the job needs, so the Parquet reader prunes the rest and receives any filter
the job applies afterwards.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(18, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


S, L, I, D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()

SCHEMAS: dict[str, T.StructType] = {
    # Confirmed fund transactions, one row per delivery from the registrar.
    "fund_trades": _schema(
        ("tano", S), ("cserialno", S), ("customerid", S), ("custtype", S),
        ("sk_fundaccount", L), ("sk_tradeaccount", L), ("sk_agency", L),
        ("agencyno", S), ("netno", S), ("bk_fundcode", S), ("sharetype", S),
        ("bonustype", S), ("sk_confirmdate", I), ("shares", MONEY),
        ("amount", MONEY), ("netvalue", PRICE), ("incflag", I),
        ("bk_tradetype", S), ("incomerule", I), ("bourseflag", S),
        ("srcsys", S), ("batchno", S)),
    "fund_products": _schema(
        ("bk_fundcode", S), ("property", S), ("tano", S), ("fund_name", S)),
    "sku_versions": _schema(
        ("sku_sk", L), ("brand_code", S), ("category_code", S),
        ("big_class", S), ("product_year", S), ("product_quarter", S),
        ("gender", S), ("product_code", S), ("color_code", S),
        ("size_code", S), ("etl_begin", D), ("etl_end", D)),
    "store_orgs": _schema(
        ("stockorg_sk", L), ("store_code", S), ("main_size_org_code", S),
        ("status", S), ("org_flag", S), ("etl_begin", D), ("etl_end", D)),
    "brand_names": _schema(
        ("brand_code", S), ("brand_name", S), ("etl_begin", D), ("etl_end", D)),
    "store_managers": _schema(
        ("store_sk", L), ("manager_org_code", S), ("etl_begin", D),
        ("etl_end", D)),
    "size_rules": _schema(
        ("brand_code", S), ("category_code", S), ("gender", S),
        ("main_size_org_code", S), ("size_code", T.ArrayType(S, True))),
    "pos_sales": _schema(
        ("line_id", L), ("sku_sk", L), ("store_sk", L), ("sale_date", D),
        ("sale_qty", L)),
    "stock_intervals": _schema(
        ("sku_sk", L), ("stockorg_sk", L), ("stock_qty", L),
        ("stock_date_begin", D), ("stock_date_end", D)),
    "stored_pages": _schema(
        ("page_id", L), ("site", S), ("url", S), ("status", I),
        ("fetched_at", T.TimestampNTZType()), ("html", S)),
    "site_rules": _schema(
        ("site", S), ("source", S), ("seed_kind", S), ("url_template", S),
        ("first_day", D), ("num_lo", I), ("num_hi", I), ("num_pad", I),
        ("link_cut", S), ("link_drop", S), ("link_keep", S), ("body_tag", S),
        ("body_attr", S), ("body_value", S), ("body_mode", S),
        ("title_rule", S), ("title_tags", T.ArrayType(S, True)),
        ("time_style", S), ("byline_rule", S), ("byline_start", S),
        ("byline_end", S)),
    "sentiment_words": _schema(
        ("word", S), ("polarity", I), ("weight", T.DoubleType())),
    "documents": _schema(
        ("doc_id", L), ("text", S), ("lang", S), ("source", S),
        ("n_chars", L)),
}

TRADE_COLUMNS = [f.name for f in SCHEMAS["fund_trades"].fields]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, root: str, name: str,
               columns: Iterable[str] | None = None) -> DataFrame:
    """Read ``name`` from ``root`` with its declared schema.

    ``columns`` narrows the projection so only those columns are decoded.
    """
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    df = reader.parquet(table_path(root, name))
    if columns is not None:
        df = df.select(*columns)
    return df
