"""Exposure documents: one XML document per row of a (file_name, content) table.

Each document is parsed where it lies with ``from_xml`` (a JVM expression, evaluated row by row inside
whole-stage code), so documents spread over all tasks and no file-per-task limit applies.

The document is read under a declared schema whose leaves are all text; typed columns are derived
with ``try_cast``.  A value that does not convert (say an amount ``N/A``) then nulls only itself,
instead of marking the whole document corrupt as a typed parse would, and "well formed" keeps its
plain meaning: the document parses as XML.  Repeated elements (``Tag``) are arrays; text with
surrounding spaces is trimmed; entity references are decoded by the parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

CORRUPT = "_corrupt_record"


def _text(*names: str) -> list[StructField]:
    return [StructField(n, StringType()) for n in names]


# The document layout as text: root -> ValueDate, ArrayOfExposures/Exposure*, ArrayOfLimits/Limit*.
EXPOSURE_TEXT = StructType(
    [
        StructField("_id", StringType()),
        StructField("Amount", StructType(_text("_VALUE", "_ccy"))),
        StructField("Maturity", StringType()),
        StructField(
            "Party",
            StructType([StructField("Address", StructType(_text("City", "Country")))] + _text("Id", "Name")),
        ),
        StructField("Product", StringType()),
        StructField("Tag", ArrayType(StringType())),
    ]
)
LIMIT_TEXT = StructType(
    _text("Id", "ParentId", "CounterpartyId")
    + [StructField("Cap", StructType(_text("Hard", "Soft", "_ccy")))]
)
DOCUMENT_TEXT = StructType(
    [
        StructField("ValueDate", StringType()),
        StructField("ArrayOfExposures", StructType([StructField("Exposure", ArrayType(EXPOSURE_TEXT))])),
        StructField("ArrayOfLimits", StructType([StructField("Limit", ArrayType(LIMIT_TEXT))])),
        StructField(CORRUPT, StringType()),
    ]
)
HEADER_TEXT = StructType([StructField("ValueDate", StringType()), StructField(CORRUPT, StringType())])

PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT, "ignoreSurroundingSpaces": "true"}


def spread(docs: DataFrame) -> DataFrame:
    """Spread documents evenly over the tasks that parse them.

    Parsing costs far more than moving the text (about a megabyte per second per task), and tables of
    documents are often stored in few large row groups, so the rows are always dealt out first.
    """
    spark = docs.sparkSession
    return docs.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))))


def parse_documents(docs: DataFrame, schema: StructType = DOCUMENT_TEXT) -> DataFrame:
    """(file_name, content) -> (file_name, well_formed, value_date, accepted, doc).

    ``doc`` is the parsed root; ``accepted`` means well formed with a ValueDate.  Callers must not
    filter on these columns before materialising them: the optimizer would push the predicate
    below the parse and evaluate ``from_xml`` once per reference.  The element readers below select
    rows with ``when`` inside the explode instead.
    """
    parsed = spread(docs).select(
        "file_name", F.from_xml(F.col("content"), schema, PARSE_OPTIONS).alias("doc")
    )
    well_formed = F.col("doc").isNotNull() & F.col(f"doc.{CORRUPT}").isNull()
    value_date = F.when(well_formed, F.col("doc.ValueDate").try_cast("bigint"))
    return parsed.select(
        "file_name",
        well_formed.alias("well_formed"),
        value_date.alias("value_date"),
        (well_formed & value_date.isNotNull()).alias("accepted"),
        "doc",
    )


def header_scan(docs: DataFrame) -> DataFrame:
    """One row per document: file_name, value_date (null when absent or unparsable), well_formed."""
    return parse_documents(docs, HEADER_TEXT).select("file_name", "value_date", "well_formed")


def typed_exposure(e: Column) -> Column:
    """Typed Exposure struct (fields in name order, as schema inference would give them)."""
    return F.struct(
        F.when(
            e["Amount"].isNotNull(),
            F.struct(
                e["Amount"]["_VALUE"].try_cast("double").alias("_VALUE"),
                e["Amount"]["_ccy"].alias("_ccy"),
            ),
        ).alias("Amount"),
        e["Maturity"].try_cast("date").alias("Maturity"),
        F.when(
            e["Party"].isNotNull(),
            F.struct(
                e["Party"]["Address"].alias("Address"),
                e["Party"]["Id"].try_cast("bigint").alias("Id"),
                e["Party"]["Name"].alias("Name"),
            ),
        ).alias("Party"),
        e["Product"].alias("Product"),
        e["Tag"].alias("Tag"),
        e["_id"].try_cast("bigint").alias("_id"),
    )


def typed_limit(x: Column) -> Column:
    """Typed Limit struct: ids as bigint, caps as double."""
    return F.struct(
        x["Id"].try_cast("bigint").alias("Id"),
        x["ParentId"].try_cast("bigint").alias("ParentId"),
        x["CounterpartyId"].try_cast("bigint").alias("CounterpartyId"),
        F.when(
            x["Cap"].isNotNull(),
            F.struct(
                x["Cap"]["Hard"].try_cast("double").alias("Hard"),
                x["Cap"]["Soft"].try_cast("double").alias("Soft"),
                x["Cap"]["_ccy"].alias("_ccy"),
            ),
        ).alias("Cap"),
    )


def exposure_elements(parsed: DataFrame, rows: str = "well_formed") -> DataFrame:
    """One row per Exposure element of documents flagged ``rows`` ('well_formed' or 'accepted'):
    file_name, value_date, pos, e (typed)."""
    arr = F.when(F.col(rows), F.col("doc.ArrayOfExposures.Exposure"))
    x = parsed.select("file_name", "value_date", F.posexplode(arr).alias("pos", "raw"))
    return x.select("file_name", "value_date", "pos", typed_exposure(F.col("raw")).alias("e"))


def limit_elements(parsed: DataFrame, rows: str = "well_formed") -> DataFrame:
    """One row per Limit element of documents flagged ``rows``: file_name, value_date, pos, l (typed)."""
    arr = F.when(F.col(rows), F.col("doc.ArrayOfLimits.Limit"))
    x = parsed.select("file_name", "value_date", F.posexplode(arr).alias("pos", "raw"))
    return x.select("file_name", "value_date", "pos", typed_limit(F.col("raw")).alias("l"))


def exposure_scan(docs: DataFrame) -> DataFrame:
    """Nested Exposure rows: file_name, _id, Amount, Maturity, Party, Product, Tag."""
    x = exposure_elements(parse_documents(docs))
    return x.select("file_name", "e._id", "e.Amount", "e.Maturity", "e.Party", "e.Product", "e.Tag")


def limit_scan(docs: DataFrame) -> DataFrame:
    """Nested Limit rows: file_name, Id, ParentId, CounterpartyId, Cap."""
    x = limit_elements(parse_documents(docs))
    return x.select("file_name", "l.Id", "l.ParentId", "l.CounterpartyId", "l.Cap")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """A folder of XML files as (file_name, content), one row per file."""
    files = spark.read.text(path, wholetext=True)
    return files.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("file_name"),
        F.col("value").alias("content"),
    )


def xml_record_scan(
    spark: SparkSession, path: str, row_tag: str, schema: StructType | str | None = None,
    mode: str = "PERMISSIVE",
) -> DataFrame:
    """One row per ``row_tag`` element in the XML files under ``path``, with the file name.

    Without ``schema`` the nested schema is inferred from the data by Spark's XML reader (fields sorted
    by name, attributes prefixed with ``_``, element text next to attributes in ``_VALUE``); pass a
    schema to skip the inference pass.  Use ``mode="FAILFAST"`` ahead of an overwrite so that a
    malformed record stops the load instead of becoming nulls.
    """
    reader = spark.read.format("xml").option("rowTag", row_tag).option("mode", mode)
    if schema is not None:
        reader = reader.schema(schema)
    rows = reader.load(path)
    return rows.select(
        F.regexp_extract(F.col("_metadata.file_path"), r"([^/]+)$", 1).alias("file_name"), *rows.columns
    )
