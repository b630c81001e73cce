"""Download planning based on open-data catalogue responses."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cursus.operators.joins import lookup
from cursus.operators.projection import evaluated_once
from cursus.runtime.scratch import materialize_with_metrics
from cursus.sources.store import Store
from cursus.sources.tables import Source, open_tables

log = logging.getLogger(__name__)

# Parse resources individually so that a malformed one does not invalidate the whole array.
RESPONSE_SCHEMA = "struct<resources: array<string>>"
RESOURCE_SCHEMA = "struct<title: string, format: string, url: string>"

CSV_FORMATS = ("csv", "text/csv")
MIN_HTTP_ERROR_STATUS = 400


def select_download_urls(responses: DataFrame) -> DataFrame:
    """Add the ``url`` of the first CSV resource containing the keyword, or else of the first CSV.

    The URL is null if the request failed, or the response is malformed or has no CSV resource.
    """
    body = F.when(F.col("http_status") < MIN_HTTP_ERROR_STATUS, F.col("body"))
    raw_resources = F.when(F.col("answer.complete"), F.col("answer.body.resources"))
    resources = F.transform(
        raw_resources, lambda resource: F.from_json(resource, RESOURCE_SCHEMA)
    )
    selected = F.coalesce(
        F.get(F.filter("csv_files", _mentions_keyword), 0), F.get("csv_files", 0)
    )
    return (
        evaluated_once(responses, "answer", _parse_json_strict(body))
        .withColumn("csv_files", F.filter(resources, _is_csv))
        .select(*responses.columns, selected["url"].alias("url"))
    )


def plan_downloads(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Return the file URL for each catalogue response and whether it still needs to be fetched.

    Publishes ``file_to_fetch`` and ``file_without_url``. Nothing is downloaded.
    """
    tables = open_tables(spark, source)
    urls = (
        select_download_urls(tables["catalog_lookups"])
        .select("lookup_id", "file_name", "url")
        .distinct()
    )
    file_counts = (
        tables["feed_files"]
        .groupBy("file_name")
        .agg(F.count("content").alias("copies"))
    )
    action = (
        F.when(F.isnull("url"), "no_url")
        .when(F.col("copies") > 0, "present")
        .otherwise("fetch")
    )
    plan, counts = materialize_with_metrics(
        lookup(urls, file_counts, "file_name", "left", spread="lookup_id").select(
            "lookup_id", "file_name", "url", action.alias("action")
        ),
        resolved=F.count("url"),
        unresolved=F.count_if(F.isnull("url")),
    )
    Store(spark, output).publish(
        {
            "file_to_fetch": plan.filter(F.col("action") == "fetch").drop("action"),
            "file_without_url": plan.filter(F.isnull("url")).select(
                "lookup_id", "file_name"
            ),
        }
    )
    log.info(
        "%(resolved)s answers resolved; %(unresolved)s are listed in file_without_url",
        counts,
    )
    return plan


def _parse_json_strict(body: Column) -> Column:
    """Parse JSON into ``struct(body, complete)``; ``complete`` is true if all of it is well-formed.

    Spark returns partial results on a parse error and ignores text after the first value. A
    sentinel field appended after the body is parsed only if neither happens.
    """
    return F.from_json(
        F.concat(F.lit('{"body":'), body, F.lit(',"complete":true}')),
        f"body {RESPONSE_SCHEMA}, complete boolean",
        {"allowSingleQuotes": "false"},
    )


def _is_csv(resource: Column) -> Column:
    has_csv_format = _lower_or_empty(resource["format"]).isin(*CSV_FORMATS)
    return has_csv_format | _lower_or_empty(resource["url"]).endswith(".csv")


def _mentions_keyword(resource: Column) -> Column:
    title, url, keyword = map(
        _lower_or_empty, (resource["title"], resource["url"], F.col("keyword"))
    )
    return title.contains(keyword) | url.contains(keyword)


def _lower_or_empty(text: Column) -> Column:
    return F.lower(F.coalesce(text, F.lit("")))
