"""Parse the trip bucket's XML listing and resolve the archive for each month."""

from __future__ import annotations

import logging
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlake.lake.scratch import ScratchDir
from flowlake.operators.dedupe import deduplicate_by_key
from flowlake.operators.evaluation import with_column_once
from flowlake.operators.partitioning import repartition_if_small

log = logging.getLogger(__name__)

_PAGE_SCHEMA = (
    "Contents array<struct<Key string, ETag string, Size string>>, problem string"
)
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "columnNameOfCorruptRecord": "problem",
}
# Spark's XML parser ignores content after the root element, so check for it separately.
_TRAILING_CONTENT = r"(?s)</ListBucketResult\s*>(?:\s|<!--.*?-->)*+."


@dataclass(frozen=True)
class TripBucket:
    """An operator's bucket of trip archives, named `[GROUP-]YYYYMM-<dataset>[.csv].zip`."""

    url: str = "https://tripdata.example/"
    dataset: str = "bikeshare-tripdata"

    @property
    def monthly_key(self) -> str:
        """Regex for monthly archive keys, capturing the file group, year and month."""
        escaped_dataset = re.escape(self.dataset)
        return rf"\A(?:([A-Z]+)-)?([0-9]{{4}})(0[1-9]|1[0-2])-{escaped_dataset}(?:\.csv)?\.zip\z"


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page into `entries`. Invalid pages are flagged `malformed`, with null entries."""
    page = F.when(
        ~F.col("body").rlike(_TRAILING_CONTENT),
        F.from_xml("body", _PAGE_SCHEMA, _XML_OPTIONS),
    )
    parsed = with_column_once(repartition_if_small(pages, "page_id"), "page", page)
    return parsed.selectExpr(
        "page_id",
        "fetched_at",
        "page IS NULL OR page.problem IS NOT NULL AS malformed",
        "IF(page.problem IS NULL, page.Contents, NULL) AS entries",
    )


def get_listed_objects(pages: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return the latest listing entry per object key. Malformed pages are logged and skipped."""
    parsed, metrics = scratch.stage_measuring(
        parse_pages(pages), malformed="count_if(malformed)"
    )
    if metrics["malformed"]:
        log.warning(
            "%d malformed pages of the bucket listing were left out",
            metrics["malformed"],
        )
    entries = (
        parsed.select(
            "page_id", "fetched_at", F.posexplode("entries").alias("position", "entry")
        )
        .filter("entry.Key != ''")
        .withColumn("source_key", F.col("entry.Key"))
    )
    latest = deduplicate_by_key(
        entries, ["source_key"], ["fetched_at", "page_id", "position"]
    )
    return latest.selectExpr(
        "source_key",
        """coalesce(btrim(entry.ETag, '"'), '') AS etag""",
        "coalesce(try_cast(entry.Size AS bigint), 0) AS size_bytes",
    )


def period_files(objects: DataFrame, bucket: TripBucket = TripBucket()) -> DataFrame:
    """Resolve the archive for each file group and month.

    If several archives match, the status is 'ambiguous' and the file columns are null.
    """

    def extract_group(index: int) -> Column:
        return F.regexp_extract("source_key", bucket.monthly_key, index)

    periods = (
        objects.filter(F.col("source_key").rlike(bucket.monthly_key))
        .groupBy(
            extract_group(1).alias("file_group"),
            F.concat_ws("-", extract_group(2), extract_group(3)).alias("period"),
        )
        .agg(
            F.expr("count(*) AS matches"),
            F.expr(
                "IF(count(*) = 1, max(struct(source_key, etag, size_bytes)), NULL) AS file"
            ),
        )
    )
    return periods.select(
        "file_group",
        "period",
        "matches",
        F.expr("IF(matches = 1, 'resolved', 'ambiguous') AS status"),
        "file.source_key",
        F.concat(F.lit(bucket.url), "file.source_key").alias("source_url"),
        "file.etag",
        "file.size_bytes",
    )
