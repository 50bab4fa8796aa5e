"""Extract the main text of web pages using per-host templates inferred from token equivalence classes.

Tokens generated by the same part of a template occur equally often on each page of a host, so they share
an occurrence vector. These classes are nested to form a template, and whatever lies between their tokens is
page-specific content. See Arasu and Garcia-Molina, "Extracting Structured Data from Web Pages" (2003).
"""

import json
import uuid
from collections import Counter, defaultdict

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    to_json,
)

from adloom.llm.batches import append_columns, map_pieces
from adloom.llm.markup import ROOT, Page
from adloom.llm.slots import Slots
from adloom.sinks.scratch import Scratch, materialise

MAX_BROADCAST_BYTES = 32 << 20
_SALT_BUCKETS = 16


def infer_templates(
    pages: DataFrame, min_pages: int = 4, min_share: float = 0.1
) -> DataFrame:
    """Infer a JSON `template` of large, frequent equivalence classes for each host in `pages` (url, html).

    Each class lists its tokens in page order, with the mean length of the text under each. A class must occur
    on at least `min_pages` pages and `min_share` of the host's pages, which limits a template to 1 / `min_share`
    times the average page's token count. No sampling is done. Occurrence vectors are compared by a random
    projection computed as a sum, so a host's pages are never collected. Pages without a host are ignored.
    """
    occurrence_schema = (
        "host string, token long, projection long, position long, weight long"
    )
    pages_with_host = pages.select(_extract_host().alias("host"), "html").dropna()
    sum_exprs = (
        F.sum(name).alias(name) for name in ("projection", "position", "weight")
    )
    tokens = map_pieces(pages_with_host, occurrence_schema, _extract_token_occurrences)
    tokens = tokens.groupBy("host", "token").agg(
        F.count("*").alias("pages"), *sum_exprs
    )
    with Scratch(pages.sparkSession) as scratch:
        tokens = scratch.stage(tokens.filter(col("pages") >= min_pages))
        host_page_counts = tokens.filter(col("token") == ROOT).selectExpr(
            "host", "pages AS host_pages"
        )
        frequent_tokens = tokens.join(host_page_counts, "host").filter(
            col("pages") >= min_share * col("host_pages")
        )
        members = expr(
            "sort_array(collect_list(struct(position, token, weight div pages AS weight))) AS members"
        )
        classes = (
            frequent_tokens.groupBy("host", "pages", "projection")
            .agg(members)
            .filter("size(members) > 1")
        )
        class_struct = "struct(-pages AS rarity, members[0].position AS start, members.token, members.weight)"
        sorted_classes = expr(f"sort_array(collect_list({class_struct}))")
        return materialise(
            classes.groupBy("host").agg(to_json(sorted_classes).alias("template"))
        )


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add a `text` column to `pages` (url, html) with the blocks in the template's main slot, one per line.

    The main slot is the part of the template with most of the host's variable, non-link text. Template
    boilerplate and elements marked up as menus, ads, comments and similar are excluded. HTML entities are
    decoded and whitespace is collapsed. Falls back to single-page extraction if there is no template, or if
    the template removes all text because the host's pages are duplicates. Null or empty html yields ''.
    Duplicate rows are preserved, and empty input gives empty output.

    `templates` is broadcast if its measured size is within `MAX_BROADCAST_BYTES`; otherwise the join key is salted.
    """
    host_col, salt_col, template_col = (
        f"{name}_{uuid.uuid4().hex}" for name in ("host", "salt", "template")
    )
    size_bytes = templates.selectExpr(
        "coalesce(sum(octet_length(host) + length(template)), 0)"
    ).first()[0]
    templates = templates.select("host", "template").toDF(host_col, template_col)
    pages = pages.withColumn(host_col, _extract_host())
    if size_bytes <= MAX_BROADCAST_BYTES:
        pages = pages.join(broadcast(templates), host_col, "left")
    else:
        salted_templates = templates.withColumn(
            salt_col, explode(lit(list(range(_SALT_BUCKETS))))
        )
        pages = pages.withColumn(
            salt_col, pmod(F.hash("url"), lit(_SALT_BUCKETS))
        ).join(salted_templates, [host_col, salt_col], "left")

    def extract_batch(sources: pa.Array) -> list[list[str]]:
        parts = [source.partition("\n") for source in sources.to_pylist()]
        parsed_templates = {
            template_json: json.loads(template_json)
            for template_json in {part[0] for part in parts}
        }
        return [
            [
                main_text(html, parsed_templates[template_json])
                for template_json, _, html in parts
            ]
        ]

    template_and_html = concat_ws("\n", coalesce(template_col, lit("[]")), "html")
    return append_columns(pages, template_and_html, "text string", extract_batch).drop(
        host_col, salt_col, template_col
    )


def main_text(html: str, classes: list[dict]) -> str:
    """Extract the main text of one page using the equivalence classes of its host's template."""
    page = Page(html)
    roles = {element.role for element in page.elements}
    # Skip classes without markup tokens: they are just co-occurring text, such as paragraphs of a duplicated article.
    nested_classes = select_nested_classes(
        page.tokens,
        [eq_class for eq_class in classes if not roles.isdisjoint(eq_class["token"])],
    )
    return Slots(page, nested_classes).main_text() or (
        Slots(page).main_text() if nested_classes else ""
    )


def select_nested_classes(tokens: list[int], classes: list[dict]) -> list[dict]:
    """Return the classes whose tokens repeat in order on a page and nest properly with every other class.

    If two classes interleave, the later one in `classes` is dropped: the rarer one, or the inner one on a tie.
    """
    classes = list(classes)
    while (invalid_idx := _find_first_invalid_class(tokens, classes)) is not None:
        del classes[invalid_idx]
    return classes


def _find_first_invalid_class(tokens: list[int], classes: list[dict]) -> int | None:
    token_lookup = {
        token: (class_idx, rank)
        for class_idx, eq_class in enumerate(classes)
        for rank, token in enumerate(eq_class["token"])
    }
    expected_ranks = [0] * len(classes)
    open_classes = []
    for class_idx, rank in (
        token_lookup[token] for token in tokens if token in token_lookup
    ):
        if rank != expected_ranks[class_idx]:
            return class_idx
        if rank == 0:
            open_classes.append(class_idx)
        if open_classes[-1] != class_idx:
            return max(class_idx, open_classes[-1])
        expected_ranks[class_idx] = (rank + 1) % len(classes[class_idx]["token"])
        if expected_ranks[class_idx] == 0:
            open_classes.pop()
    return open_classes[-1] if open_classes else None


def _extract_token_occurrences(hosts: pa.Array, sources: pa.Array) -> list:
    page_indices, columns = [], ([], [], [], [])
    for page_idx, html in enumerate(sources.to_pylist()):
        page, coefficient = (
            Page(html),
            xxhash.xxh32_intdigest(html.encode()) % 2**24 - 2**23,
        )
        slots, weights = Slots(page), defaultdict(int)
        for element in page.elements:
            weights[element.role] += slots.weight(element)
        token_counts = Counter(page.tokens)
        projections = (coefficient * count for count in token_counts.values())
        page_columns = (
            token_counts,
            projections,
            range(len(token_counts)),
            (weights[token] for token in token_counts),
        )
        page_indices += [page_idx] * len(token_counts)
        for column, values in zip(columns, page_columns):
            column += values
    return [hosts.take(page_indices), *columns]


def _extract_host() -> Column:
    host = regexp_extract(
        "url", r"^\s*(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?([^/?#:]+)", 1
    )
    return nullif(lower(host), lit(""))
