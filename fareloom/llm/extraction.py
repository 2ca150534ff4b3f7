"""Main text extraction from web pages, using a wrapper (page template) inferred for each host.

Inference uses every page. Each task aligns the pages it reads by host, and only the resulting partial
wrappers are shuffled. They are merged in two stages to spread a skewed host across many tasks.
A wrapper retains every layout of its host, however rare.
"""

from collections.abc import Iterator
from functools import lru_cache
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    lower,
    octet_length,
    regexp_extract,
    spark_partition_id,
)

from fareloom.llm.arrays import iter_row_slices
from fareloom.llm.html_blocks import parse_page
from fareloom.llm.main_text import extract_main_text
from fareloom.llm.runtime import (
    Batches,
    broadcast_if_small,
    hash_bucket,
    map_batches,
    shuffle_partitions,
    store,
)
from fareloom.llm.wrappers import Wrapper

_WRAPPER_SCHEMA = "host string, part long, place long, wrapper string"
_TEXT_SCHEMA = "page_id long, url string, text string"
_WRAPPERS_PER_BATCH = 256
# Above this size, co-partitioning pages with their wrapper is cheaper than joining it to each page. Output is the same.
_MAX_JOINED_WRAPPER_BYTES = 64 * 2**10


def extract_host(url: Column) -> Column:
    """Extract the lowercase host from a URL, without user info or port; an empty string if there is none."""
    host = regexp_extract(
        url, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:]*)", 1
    )
    return lower(coalesce(host, lit("")))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one wrapper per host in ``pages`` (url, html). Returns host and wrapper, in ``Wrapper.to_json`` format."""
    pages_with_host = pages.select(
        extract_host(col("url")).alias("host"),
        spark_partition_id().alias("place"),
        "html",
    )
    wrappers = map_batches(
        pages_with_host.filter((col("host") != "") & col("html").isNotNull()),
        _infer_partial_wrappers,
        _WRAPPER_SCHEMA,
    )
    for num_buckets in (shuffle_partitions(pages.sparkSession), 1):
        salted_wrappers = wrappers.withColumn(
            "part", hash_bucket(num_buckets, "place")
        ).repartition("host", "part")
        wrappers = map_batches(
            salted_wrappers.sortWithinPartitions(salted_wrappers.columns),
            _merge_wrappers,
            _WRAPPER_SCHEMA,
        )
    return wrappers.select("host", "wrapper")


def extract_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return page_id, url and the extracted article ``text`` (one line per block) for every row of ``pages``.

    By default, ``wrappers`` are inferred from ``pages``. A page with no host or wrapper uses a wrapper inferred from
    that page alone. Null or empty HTML yields empty text, and HTML of any length or depth is parsed in full. If two
    sections of a page have equal weight, both are kept. Duplicate rows are preserved, null ids and URLs are passed
    through, other columns are ignored, and empty input yields no rows.
    """
    wrappers = store(
        (
            infer_wrappers(pages)
            if wrappers is None
            else wrappers.select("host", "wrapper")
        ),
        "wrappers",
    )
    pages_with_host = pages.select(
        col("page_id").cast("long"),
        "url",
        "html",
        extract_host(col("url")).alias("host"),
    )
    is_large = octet_length("wrapper") > _MAX_JOINED_WRAPPER_BYTES
    small_wrappers = wrappers.filter(~is_large)
    large_wrappers = wrappers.filter(is_large)
    if large_wrappers.isEmpty():
        return _extract_with_join(pages_with_host, small_wrappers)
    large_wrapper_hosts = broadcast_if_small(large_wrappers.select("host"))
    texts = _extract_with_join(
        pages_with_host.join(large_wrapper_hosts, "host", "left_anti"), small_wrappers
    )
    return texts.unionByName(
        _extract_by_partition(
            pages_with_host.join(large_wrapper_hosts, "host", "left_semi"),
            large_wrappers,
        )
    )


def _extract_with_join(pages_with_host: DataFrame, wrappers: DataFrame) -> DataFrame:
    return map_batches(
        pages_with_host.join(broadcast_if_small(wrappers), "host", "left"),
        _extract_joined_batches,
        _TEXT_SCHEMA,
    )


def _extract_by_partition(pages_with_host: DataFrame, wrappers: DataFrame) -> DataFrame:
    """Extract text from pages partitioned by salted host, with one wrapper row sorted ahead of each bucket's pages."""
    salted_pages = pages_with_host.withColumn(
        "part",
        hash_bucket(shuffle_partitions(pages_with_host.sparkSession), "page_id", "url"),
    )
    wrapper_rows = (
        salted_pages.select("host", "part")
        .distinct()
        .join(wrappers.hint("merge"), "host")
    )
    rows = salted_pages.unionByName(wrapper_rows, allowMissingColumns=True).repartition(
        "host", "part"
    )
    return map_batches(
        rows.sortWithinPartitions("host", "part", isnull("wrapper")),
        _extract_partitioned_batches,
        _TEXT_SCHEMA,
    )


def _iter_rows(batch: pa.RecordBatch, largest_column: str) -> Iterator[dict]:
    for row_slice in iter_row_slices(batch[largest_column]):
        yield from batch[row_slice].to_pylist()


def _serialize_wrappers(records: Iterator[tuple[str, int, Wrapper]]) -> Batches:
    for chunk in batched(records, _WRAPPERS_PER_BATCH):
        hosts, partition_ids, wrappers = zip(*chunk, strict=True)
        serialized = [wrapper.to_json() for wrapper in wrappers]
        yield pa.record_batch(
            {
                "host": hosts,
                "part": [0] * len(chunk),
                "place": partition_ids,
                "wrapper": serialized,
            }
        )


def _infer_partial_wrappers(batches: Batches) -> Batches:
    for batch in batches:
        wrappers_by_host: dict[str, tuple[str, int, Wrapper]] = {}
        for page in _iter_rows(batch, "html"):
            page_wrapper = Wrapper.of([parse_page(page["html"])])
            host_wrapper = wrappers_by_host.setdefault(
                page["host"], (page["host"], page["place"], page_wrapper)
            )[2]
            if host_wrapper is not page_wrapper:
                host_wrapper.generalise(page_wrapper)
        yield from _serialize_wrappers(iter(wrappers_by_host.values()))


def _merge_wrappers(batches: Batches) -> Batches:
    def merge_group(rows: Iterator[dict]) -> tuple[str, int, Wrapper]:
        first_row = next(rows)
        wrapper = Wrapper.from_json(first_row["wrapper"])
        for row in rows:
            wrapper.generalise(Wrapper.from_json(row["wrapper"]))
        return first_row["host"], first_row["place"], wrapper

    rows = (row for batch in batches for row in _iter_rows(batch, "wrapper"))
    return _serialize_wrappers(
        merge_group(group)
        for _, group in groupby(rows, lambda row: (row["host"], row["part"]))
    )


def _extract_joined_batches(batches: Batches) -> Batches:
    parse_wrapper = lru_cache(maxsize=256)(Wrapper.from_json)
    for batch in batches:
        texts = []
        for row in _iter_rows(batch.select(["html", "wrapper"]), "html"):
            page = parse_page(row["html"] or "")
            texts.append(
                extract_main_text(
                    page,
                    (
                        parse_wrapper(row["wrapper"])
                        if row["wrapper"]
                        else Wrapper.of([page])
                    ),
                )
            )
        yield batch.select(["page_id", "url"]).append_column(
            "text", pa.array(texts, pa.string())
        )


def _extract_partitioned_batches(batches: Batches) -> Batches:
    wrapper = None
    for batch in batches:
        texts = []
        for row in _iter_rows(batch.select(["html", "wrapper"]), "html"):
            if row["wrapper"] is None:
                texts.append(extract_main_text(parse_page(row["html"] or ""), wrapper))
            else:
                wrapper = Wrapper.from_json(row["wrapper"])
        pages = batch.select(["page_id", "url"]).filter(batch["wrapper"].is_null())
        yield pages.append_column("text", pa.array(texts, pa.string()))
