"""Extract the main text of web pages by inferring each host's template.

A token is an element or a text block together with its path. Tokens generated by the same template
occur equally often on every page, so they share an occurrence vector and form an equivalence class
(Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages", 2003). Frequent classes with
a consistent token order are nested to form the template. The remaining text fills its slots, from
which :mod:`parcelmill.llm.page_slots` extracts the article.

Each occurrence vector is stored as one combined hash, which is partially aggregated before the
shuffle. No task has to hold all pages of a host, and a template is at most twenty times the size
of an average page.
"""

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    bit_xor,
    bool_or,
    col,
    collect_list,
    count,
    greatest,
    lit,
    lower,
    nullif,
    posexplode,
    regexp_extract,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from parcelmill.llm.markup import Element, parse_page, token
from parcelmill.llm.page_slots import extract_article_text, build_template
from parcelmill.llm.tables import settle, settled
from parcelmill.llm.words import iter_chunks
from parcelmill.operators.joins import lookup_join
from parcelmill.operators.rows import latest_per_key

_MIN_PAGE_FRACTION = 0.05
_TOKEN_SCHEMA = (
    "host string, content long, token array<long>, parent array<long>, n array<int>, "
    "chars array<int>"
)
_ELEMENT_MARKER = -1


def extract_main_text(pages: DataFrame, least_pages: int = 5) -> DataFrame:
    """Return ``page_id``, ``url`` and the article ``text`` for each row of (page_id, url, html).

    Blocks are joined with newlines, and whitespace within a block is collapsed to a single space.
    An equivalence class must occur on at least ``least_pages`` distinct pages and 5% of its host's
    pages; duplicate pages count once. If there is no template, as for a null url, the page's own
    text statistics are used instead of the host's. Content marked up as navigation, ads, forms,
    comments and so on is always excluded.

    Pages are parsed in full. Each input row yields one output row, so duplicate rows and null ids
    are preserved. A null or empty page yields an empty text. Other columns are ignored.
    """
    with_host = pages.select(
        "page_id", "url", col("html").cast("string"), _extract_host().alias("host")
    )
    templates = deduce_templates(with_host, least_pages)
    text = arrow_udf(_extract_article_texts, "string")("host", "html", "template")
    return lookup_join(with_host, templates, ["host"], "left").select(
        "page_id", "url", text.alias("text")
    )


@settled
def deduce_templates(pages: DataFrame, least_pages: int) -> DataFrame:
    """Infer each host's ``template``, a list of tokens with their parents, from (host, html)."""
    tokenized = (
        pages.select("host", "html").dropna().mapInArrow(_tokenize, _TOKEN_SCHEMA)
    )
    distinct_pages = settle(latest_per_key(tokenized, ["host", "content"], order=[]))
    occurrences = distinct_pages.select(
        "host", "content", posexplode(arrays_zip("token", "parent", "n", "chars"))
    ).select("host", "content", "pos", "col.*")
    token_stats = settle(_compute_token_stats(occurrences, least_pages))
    page_counts = distinct_pages.groupBy("host").agg(count("*").alias("host_pages"))
    frequent = lookup_join(
        token_stats.filter(col("token").isNotNull()), page_counts, ["host"]
    ).filter(col("pages") >= _MIN_PAGE_FRACTION * col("host_pages"))
    # Text that shares its occurrence vector with no element is just a phrase common to some articles.
    has_markup = bool_or("is_element").over(Window.partitionBy("host", "vector"))
    classes = settle(
        frequent.withColumn("with_markup", has_markup).filter("with_markup")
    )

    slot_chars = token_stats.groupBy("host", col("parent").alias("token")).agg(
        F.sum("chars").alias("filled"), F.sum("own_chars").alias("own")
    )
    members = (
        classes.join(
            _find_unordered_classes(occurrences, classes),
            ["host", "vector", "parent"],
            "left",
        )
        .filter(col("is_element") | col("disordered").isNull())
        .join(slot_chars, ["host", "token"], "left")
    )
    member = struct(
        "token",
        "parent",
        "is_element",
        "vector",
        "repeats",
        (zeroifnull("filled") / col("pages")).alias("chars"),
        (zeroifnull("own") / col("pages")).alias("own_chars"),
    )
    return members.groupBy("host").agg(collect_list(member).alias("template"))


def _extract_host() -> Column:
    host = regexp_extract(
        "url", r"^\s*(?:(?:[\w+.-]+:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)", 1
    )
    return nullif(lower(host), lit(""))


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each page's distinct tokens in document order, along with its ``content`` hash."""
    long_list = pa.list_(pa.int64())
    int_list = pa.list_(pa.int32())
    schema = pa.schema(
        dict(
            content=pa.int64(),
            token=long_list,
            parent=long_list,
            n=int_list,
            chars=int_list,
        )
    )
    for batch in batches:
        for chunk in iter_chunks(batch["html"]):
            records = [
                _tokenize_page(html) for html in batch["html"][chunk].to_pylist()
            ]
            token_batch = pa.RecordBatch.from_pylist(records, schema)
            yield token_batch.add_column(0, "host", batch["host"][chunk])


def _tokenize_page(html: str) -> dict:
    counts = Counter()
    parents = {}
    chars = {}
    suspects = set()
    content_hash = 0
    for node in parse_page(html):
        if isinstance(node, Element):
            if node.furniture:
                continue
            key = node.role
            parent = node.parent
            length = _ELEMENT_MARKER
            if node.suspect or (
                parent in suspects and node.tag not in ("article", "main")
            ):
                suspects.add(node)
        elif node.element.furniture:
            continue
        else:
            parent = node.element
            length = len(node.text) - node.linked
            key = token(parent.role, node.text)
            if length and parent not in suspects and key not in counts:
                content_hash ^= key
        counts[key] += 1
        parents[key], chars[key] = parent.role, length
    return {
        "content": content_hash,
        "token": [*counts],
        "parent": [*parents.values()],
        "n": [*counts.values()],
        "chars": [*chars.values()],
    }


def _compute_token_stats(occurrences: DataFrame, least_pages: int) -> DataFrame:
    """Aggregate statistics per frequent token, pooling each parent's rare tokens under null."""
    token_stats = occurrences.groupBy("host", "parent", "token").agg(
        count("*").alias("pages"),
        bit_xor(xxhash64("content", "n")).alias("vector"),
        F.max("n").alias("most"),
        F.max("chars").alias("length"),
    )
    is_frequent = col("pages") >= least_pages
    length = greatest("length", lit(0))
    return token_stats.groupBy(
        "host", "parent", when(is_frequent, col("token")).alias("token")
    ).agg(
        F.max("pages").alias("pages"),
        F.max("vector").alias("vector"),
        (F.max("most") > 1).alias("repeats"),
        (F.max("length") == _ELEMENT_MARKER).alias("is_element"),
        F.sum(length * col("pages")).alias("chars"),
        F.sum(when(col("pages") == 1, length).otherwise(0)).alias("own_chars"),
    )


def _find_unordered_classes(occurrences: DataFrame, classes: DataFrame) -> DataFrame:
    """Find (class, parent) groups that contain text and whose token order varies across pages."""
    group_keys = ["host", "vector", "parent"]
    has_text = bool_or(~col("is_element")).over(Window.partitionBy(group_keys))
    candidates = (
        classes.withColumn("worded", has_text)
        .filter("worded")
        .select(*group_keys, "token")
    )
    ordered_tokens = sort_array(collect_list(struct("pos", "token")))["token"]
    return (
        lookup_join(occurrences, settle(candidates), ["host", "parent", "token"])
        .groupBy(*group_keys, "content")
        .agg(xxhash64(ordered_tokens).alias("order"))
        .groupBy(group_keys)
        .agg((F.min("order") < F.max("order")).alias("disordered"))
        .filter("disordered")
    )


def _extract_article_texts(
    hosts: pa.Array, pages: pa.Array, templates: pa.Array
) -> pa.Array:
    template_cache, texts = {}, []
    for host, page, members in zip(hosts.to_pylist(), pages, templates):
        if host not in template_cache:
            template_cache[host] = build_template(members.as_py() or [])
        texts.append(extract_article_text(page.as_py() or "", template_cache[host]))
    return pa.array(texts, pa.string())
