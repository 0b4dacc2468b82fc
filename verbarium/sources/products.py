"""Product metadata: loose JSON records parsed into a typed product table.

Records are JSON objects whose strings may also be single-quoted, as written
by a scripting-language dictionary dump.  Only JSON escapes are accepted, so a
``\\xNN`` escape, a ``None`` literal, a cut-short line or a blank line does not
parse.  Spark's JSON reader does the parsing with a declared schema, in
parallel and without an inference pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Declared layout of one metadata record; keys not listed are ignored.
PRODUCT_RECORD_SCHEMA = (
    "asin string, title string, price double, imUrl string, brand string, description string, "
    "categories array<array<string>>, salesRank map<string,bigint>, "
    "related struct<also_bought: array<string>, also_viewed: array<string>, bought_together: array<string>>"
)

JSON_OPTIONS = {"allowSingleQuotes": "true", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE"}

# An escaped single quote, which JSON doesn't know.
_QUOTE_ESCAPE = r"(?<!\\)(?:\\\\)*+\\'"

# What a number, a literal, a list or an object leaves when it is read as a string.
_NOT_A_STRING = r"^(?:[-+0-9.eE]+|true|false|[\[{].*)$"
_OTHER_TYPES = ("double", "boolean", "array<string>", "map<string,string>")

PRODUCT_COLUMNS = [
    "line_id",
    "asin",
    "title",
    "price",
    "brand",
    "description",
    "im_url",
    "categories",
    "sales_rank",
    "also_bought",
    "also_viewed",
    "bought_together",
]


def _parsed(records: DataFrame, record_col: str) -> DataFrame:
    # Between brackets and followed by an element of our own, the record is one complete value exactly if there are two elements.
    whole = F.concat(F.lit("["), F.col(record_col), F.lit(',{"complete":1}]'))
    parsed = records.withColumn("_w", F.from_json(whole, f"array<struct<{PRODUCT_RECORD_SCHEMA}, complete: int>>", JSON_OPTIONS))
    asin = F.get("_w", F.lit(0))["asin"]
    # Such an asin is read again as each type that isn't a string: a string is null in all of them.
    as_type = lambda name: F.get(F.from_json(whole, f"array<struct<asin: {name}>>", JSON_OPTIONS), F.lit(0))["asin"]
    string = F.when(asin.rlike(_NOT_A_STRING), F.coalesce(*(as_type(t).cast("string") for t in _OTHER_TYPES)).isNull()).otherwise(True)
    one = (F.size("_w") == 2) & (F.get("_w", F.lit(1))["complete"] == 1)
    ok = one & asin.isNotNull() & ~F.col(record_col).rlike(_QUOTE_ESCAPE) & string
    return parsed.withColumn("_p", F.get("_w", F.lit(0))).withColumn("_ok", F.coalesce(ok, F.lit(False)))


def _typed(parsed: DataFrame, id_col: str) -> DataFrame:
    p = F.col("_p")
    return parsed.where("_ok").select(
        F.col(id_col).alias("line_id"),
        p["asin"].alias("asin"),
        p["title"].alias("title"),
        F.when(F.abs(p["price"]) < float("inf"), p["price"]).alias("price"),
        p["brand"].alias("brand"),
        p["description"].alias("description"),
        p["imUrl"].alias("im_url"),
        p["categories"].alias("categories"),
        p["salesRank"].alias("sales_rank"),
        p["related"]["also_bought"].alias("also_bought"),
        p["related"]["also_viewed"].alias("also_viewed"),
        p["related"]["bought_together"].alias("bought_together"),
    )


def parse_product_records(records: DataFrame, id_col: str = "line_id", record_col: str = "record") -> DataFrame:
    """Typed products, one row per line that parses to an object with a string asin.

    A product on two lines gives two rows.  Absent keys give nulls; integer
    prices become doubles and a price of 0.0 is kept.
    """
    return _typed(_parsed(records, record_col), id_col)


def split_product_records(
    records: DataFrame, id_col: str = "line_id", record_col: str = "record", raw_col: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """``(products, quarantine)``: typed rows and the raw lines that give none.

    Where ``record_col`` was made from another column, ``raw_col`` names that one.
    """
    parsed = _parsed(records, record_col)
    quarantine = parsed.where(~F.col("_ok")).select(F.col(id_col).alias("line_id"), F.col(raw_col or record_col).alias("record"))
    return _typed(parsed, id_col), quarantine


def priced_products(products: DataFrame) -> DataFrame:
    """``(asin, price)`` of every product line that carries a numeric price."""
    return products.where(F.col("price").isNotNull()).select("asin", "price")


def read_json_lines(spark: SparkSession, path: str, schema: str = PRODUCT_RECORD_SCHEMA) -> DataFrame:
    """Read JSON Lines, plain or gzip (the codec follows the file extension).

    The schema is declared, so no inference pass runs; lines that do not parse
    come back as rows of nulls.
    """
    return spark.read.options(**JSON_OPTIONS).schema(schema).json(path)


def read_product_meta_json(spark: SparkSession, path: str) -> DataFrame:
    """Typed products from JSON Lines metadata files, plain or gzip.

    Lines are read as text and parsed with the declared schema; ``line_id`` is
    a unique id per line (not its position).
    """
    lines = spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("value").alias("record"),
    )
    return parse_product_records(lines)
