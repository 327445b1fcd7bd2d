"""Landed raw files: parsing, triage and choice of the newest version.

A landed file is a row ``city, file_name, fetched_at, n_bytes, body``.  The same
file may be landed several times (a newer fetch replaces an older one) and the
same version may be landed twice (identical copies).

Bodies are the bulk of the data, so each is parsed where it was read, and only the
small key table of newest versions (``city, file_name, fetched_at``) is aggregated
and joined to parsed rows.  Bodies are shuffled once, before they are parsed, only
where the table's layout would leave many of them to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airweave.functions import batch_of, computed_once, is_json_name
from airweave.operators.cities import bounded_broadcast

# Top-level fields read from each feed's body.  Values are kept as VARIANT, so a
# field of an unexpected JSON type never invalidates the document.
POLLUTION_DOC = "coord variant, list variant, cod variant, message variant"
WEATHER_DOC = "latitude variant, longitude variant, error variant, reason variant, daily variant"

_DOC_SCHEMA = {"pollution": POLLUTION_DOC, "weather": WEATHER_DOC}
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}
_END = "end of body"

# Bodies that a task should parse; parsing takes far longer than moving them.
BYTES_PER_TASK = 8 << 20


def parse_body(body: Column, feed: str) -> Column:
    """The body as an array of the feed's document and an end mark.

    The parser stops after the first complete value and ignores what follows.
    So the body is parsed as the first element of an array whose second one is a
    mark: only one JSON value, with white space around it at most, leaves both
    in their places.  NaN and Infinity count as numbers.
    """
    marked = F.concat(F.lit("["), body, F.lit(f',{{"_end":"{_END}"}}]'))
    return F.from_json(marked, f"array<struct<{_DOC_SCHEMA[feed]}, _end string>>", _PARSE_OPTIONS)


def parse_plain_body(body: Column, doc: str) -> Column:
    """The body parsed straight into the fields ``doc`` of fixed types; see :func:`fits`.

    This takes a fraction of the time of :func:`parse_body`, which is left to the
    bodies that don't fit: those with a value of another shape, such as a number in
    place of an object, and those that are not one JSON object.  As text, a quoted
    Infinity looks like a bare one, and the end mark's text like the mark, so bodies
    with either don't fit.
    """
    marked = F.concat(F.lit('{"parts":['), body, F.lit(f',{{"_end":"{_END}"}}]}}'))
    schema = f"parts array<struct<{doc}, _end string>>, misfit string"
    unclear = body.contains("Inf") | body.contains("INF") | body.contains(_END)
    return F.when(~unclear, F.from_json(marked, schema, {**_PARSE_OPTIONS, "columnNameOfCorruptRecord": "misfit"}))


def fits(read: Column) -> Column:
    """True when :func:`parse_plain_body` has read all of a body, as one JSON object."""
    return read.isNotNull() & read["misfit"].isNull() & is_object(read["parts"])


def is_object(parts: Column) -> Column:
    """True when the parsed body was exactly one JSON object."""
    in_place = (F.size(parts) == 2) & F.get(parts, 0).isNotNull() & (F.get(parts, 1)["_end"] == _END)
    return F.coalesce(in_place, F.lit(False))


def _has_items(v: Column, path: str = "$") -> Column:
    """True when there is a list with an element, without unpacking the list."""
    return F.try_variant_get(v, f"{path}[0]", "variant").isNotNull()


def _status(feed: str, doc: Column, ok_object: Column) -> Column:
    fn, n_bytes = F.col("file_name"), F.col("n_bytes")
    if feed == "pollution":
        has_items = _has_items(doc["list"])
        is_error = doc["cod"].isNotNull() & doc["list"].isNull()
    else:
        has_items = _has_items(doc["daily"], "$.time")
        err_kind = F.schema_of_variant(doc["error"])
        is_error = (err_kind == F.lit("BOOLEAN")) & F.coalesce(
            F.try_variant_get(doc["error"], "$", "boolean"), F.lit(False)
        )
    return (
        F.when(~is_json_name(fn), F.lit("ignored"))
        .when(n_bytes == 0, F.lit("empty_file"))
        .when(~ok_object, F.lit("corrupt"))
        .when(is_error, F.lit("error"))
        .when(~has_items, F.lit("no_data"))
        .otherwise(F.lit("ok"))
    )


def spread(raw: DataFrame) -> DataFrame:
    """Landed rows dealt evenly over tasks, if one task of the scan would hold too many bodies.

    A Parquet row group is read by one task, however large its bodies are.  Their
    sizes are known from ``n_bytes``, so no body is read to find out.
    """
    by_task = raw.groupBy(F.spark_partition_id()).agg(F.sum("n_bytes").alias("held"))
    most, total = by_task.agg(F.max("held"), F.sum("held")).first()
    if (most or 0) <= 2 * BYTES_PER_TASK:
        return raw
    return raw.repartition(1 + total // BYTES_PER_TASK, "city", "file_name", "fetched_at")


def numbered(raw: DataFrame) -> DataFrame:
    """Landed rows, ready to be parsed, with ``landed``, a number that a row's copies do not share.

    It is given where the row is read, so that a task run again gives the same.  Rows
    that have it already are ready, so several jobs can share them.
    """
    return raw if "landed" in raw.columns else spread(raw.withColumn("landed", F.monotonically_increasing_id()))


def with_doc(raw: DataFrame, feed: str) -> DataFrame:
    """Adds the parsed document ``doc`` and the triage ``status`` of each row.

    Every body is parsed once.
    """
    body = F.col("body")
    wanted = is_json_name("file_name") & (F.col("n_bytes") > 0)
    parts = F.when(wanted, parse_body(body, feed))
    parsed = numbered(raw).select("*", computed_once(_parts=parts))
    doc = F.when(is_object(F.col("_parts")), F.get("_parts", 0))
    parsed = parsed.withColumn("doc", doc).drop("_parts")
    return parsed.withColumn("status", _status(feed, F.col("doc"), F.col("doc").isNotNull()))


def latest_keys(raw: DataFrame) -> DataFrame:
    """``city, file_name, fetched_at`` of the newest version of every landed file.

    Reads only the key columns; the aggregation is combined map-side, so a file
    landed many times still sends one row per task through the shuffle.
    """
    return raw.groupBy("city", "file_name").agg(F.max("fetched_at").alias("fetched_at"))


def keep_newest(rows: DataFrame, latest: DataFrame, dedupe_on: list[str]) -> DataFrame:
    """Rows of newest file versions only, identical copies once.

    ``rows`` carries ``city, file_name, fetched_at``; ``dedupe_on`` extends those
    keys to the grain of ``rows`` (for example the list position of a reading).
    The deduplication reuses the join's partitioning, so it adds no shuffle.
    """
    kept = rows.join(latest, ["city", "file_name", "fetched_at"], "left_semi")
    return kept.dropDuplicates(["city", "file_name", "fetched_at", *dedupe_on])


def newest_landed(raw: DataFrame) -> DataFrame:
    """A raw table with every landed file once, in its newest version.

    Replaced versions and copies are found from the key columns alone, and told by
    their places in the table's Parquet files.  A bounded list of them goes to every
    task, so bodies are neither shuffled nor parsed in vain; where more was replaced,
    the landed rows are shuffled once, before they are parsed.
    """
    place = ["_file", "_row"]
    placed = raw.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    newest_first = Window.partitionBy("city", "file_name").orderBy(F.desc("fetched_at"), *place)
    replaced = placed.select(*place, F.row_number().over(newest_first).alias("nth")).where("nth > 1").select(*place)
    return placed.join(bounded_broadcast(replaced), place, "left_anti").drop(*place)


def triage(raw: DataFrame, feed: str) -> DataFrame:
    """Status of every distinct landed row of one feed.

    ``status`` is the first of: ignored (name not ending in '.json'), empty_file,
    corrupt (not one JSON object), error (an error response), no_data (no
    readings or no dates), ok.  ``newest`` marks rows no later version replaces.
    """
    rows = (
        with_doc(raw, feed)
        .select("city", "file_name", "fetched_at", "n_bytes", "status")
        .dropDuplicates(["city", "file_name", "fetched_at"])
    )
    latest = latest_keys(raw).withColumn("newest", F.lit(True))
    return (
        rows.join(latest, ["city", "file_name", "fetched_at"], "left")
        .select(
            F.lit(feed).alias("feed"),
            "city",
            "file_name",
            "fetched_at",
            "n_bytes",
            "status",
            F.coalesce(F.col("newest"), F.lit(False)).alias("newest"),
        )
    )


def usable_docs(raw: DataFrame, feed: str) -> DataFrame:
    """Every landed version whose name ends in '.json' and whose body is one
    JSON object, with its parsed ``doc`` and ``batch``; not yet deduplicated."""
    return (
        with_doc(raw, feed)
        .where(F.col("status").isin("error", "no_data", "ok"))
        .select(
            F.col("landed"),
            F.col("city"),
            F.col("file_name"),
            batch_of("file_name").alias("batch"),
            F.col("fetched_at"),
            F.col("n_bytes"),
            F.col("status"),
            F.col("doc"),
            F.col("body"),
        )
    )
