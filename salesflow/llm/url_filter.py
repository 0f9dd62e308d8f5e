"""Block and allow rules for page addresses, carried over to pages that are the same by redirect.

A rule names a host, with its subdomains, and the start of a path; the longest
rule that fits a page decides.  A page that no rule fits may still be another
name of one that a rule blocks: canonical links and refresh redirects in the
pages' HTML connect addresses, and all addresses of a connected component get
one verdict.  Pages that differ in their query string are different addresses,
though rules look at host and path alone.  An allow rule anywhere in the component outweighs block rules.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesflow.llm.components import components
from salesflow.llm.storage import written

ALLOW, BLOCK = "allow", "block"
TAG = r"(?i)<(?:link|meta|base)\b[^>]*>"
ATTRIBUTE = re.compile(r"""([^\s"'<>/=]+)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""")
#: What follows the seconds in the content of a refresh tag.
REFRESH = re.compile(r"""\s*[\d.]*\s*[;,]?\s*(?:url\s*=\s*)?(?:"([^"]*)|'([^']*)|(.*))""", re.IGNORECASE | re.DOTALL)


class Rule(NamedTuple):
    """A verdict for a host (with its subdomains) and path, written like `example.com/en/`."""

    verdict: str
    address: str


def host_of(url: Column) -> Column:
    """What stands between `://` and the path, A-Z lower-cased; empty for null or other texts."""
    host = F.regexp_extract(_after_scheme(url), r"^[^/?#]*", 0)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to `?` or `#`."""
    return F.regexp_extract(_after_scheme(url), r"^[^/?#]*([^?#]*)", 1)


def query_of(url: Column) -> Column:
    """The query string with its `?`, up to `#`; empty if there is none."""
    return F.regexp_extract(_after_scheme(url), r"^[^?#]*(\?[^#]*)", 1)


def _after_scheme(url: Column) -> Column:
    at = F.instr(url, "://")
    return F.coalesce(F.when(at > 0, F.substring(url, at + 3, F.length(url))), F.lit(""))


def longest_rule(rules: list[Rule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as `struct<verdict, rule>`, or null."""
    found = F.lit(None).cast("struct<verdict:string,rule:string>")
    for verdict, address in sorted(rules, key=lambda rule: len(rule.address)):
        name, slash, rest = address.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)
        found = F.when(fits, F.struct(F.lit(verdict).alias("verdict"), F.lit(address).alias("rule"))).otherwise(found)
    return found


def _joined(base: str, link: str) -> str:
    """`link` as a full URL, seen from `base`; empty if it is none."""
    try:
        return urljoin(base, link.strip())
    except ValueError:
        return ""


def named_addresses(url: str, tags: list[str]) -> list[str]:
    """Full URLs that the `link`, `meta` and `base` tags of the page at `url` name as its own address."""
    links, base = [], None
    for tag in tags:
        found = {}
        for name, *values in ATTRIBUTE.findall(tag):
            found.setdefault(name.lower(), html.unescape("".join(values)))
        kind = tag[1:5].lower()
        if kind == "base" and base is None:
            base = found.get("href")
        elif kind == "link" and "canonical" in found.get("rel", "").lower().split():
            links.append(found.get("href", ""))
        elif kind == "meta" and found.get("http-equiv", "").strip().lower() == "refresh":
            links.append("".join(part or "" for part in REFRESH.match(found.get("content", "")).groups()))
    base = _joined(url, base or "") or url
    return [full for link in links if link.strip() and "://" in (full := _joined(base, link))]


def _targets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = [(row["url"], target) for row in batch.to_pylist() for target in named_addresses(row["url"], row["tags"])]
        yield pa.RecordBatch.from_arrays([pa.array(side, pa.string()) for side in (zip(*pairs, strict=True) if pairs else ([], []))], names=["url", "target"])


def judge_pages(pages: DataFrame, rules: list[Rule]) -> DataFrame:
    """`page_id`, `host`, `path`, `rule` and `verdict` for every row of `pages` (`page_id`, `url`, `html`).

    Pages without a rule get their component's verdict, and `allow` if that has
    none either.  Null URLs, and those without `://`, have an empty host and path.
    """
    address = ["host", "path", "query"]

    def parts(url: Column) -> list[Column]:
        return [part(url).alias(name) for part, name in zip((host_of, path_of, query_of), address, strict=True)]

    judged = pages.select("page_id", *parts(F.col("url"))).withColumn("found", longest_rule(rules, F.col("host"), F.col("path")))
    names_other = F.lower("html").contains("canonical") | F.lower("html").contains("refresh")
    tags = pages.where(names_other & (host_of(F.col("url")) != "")).select("url", F.regexp_extract_all("html", F.lit(TAG), F.lit(0)).alias("tags"))
    linked = written(
        tags.mapInArrow(_targets, "url string, target string")
        .select(F.struct(*parts(F.col("url"))).alias("page"), F.struct(*parts(F.col("target"))).alias("target"))
        .where("target.host <> ''")
        .distinct(),
        "page-links",
    )
    ends = linked.select("page.*").unionByName(linked.select("target.*"))
    groups = components(linked.select(F.xxhash64("page").alias("a"), F.xxhash64("target").alias("b")))
    addresses = ends.distinct().withColumn("node", F.xxhash64(F.struct(*address))).join(groups, "node")
    # `allow` sorts before `block`, so the least verdict is the one that counts.
    verdicts = addresses.groupBy("component").agg(
        F.min(longest_rule(rules, F.col("host"), F.col("path"))["verdict"]).alias("carried")
    )
    carried = addresses.join(verdicts, "component").select(*address, "carried").where("carried is not null")
    return judged.join(carried, address, "left").select(
        "page_id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce("found.verdict", "carried", F.lit(ALLOW)).alias("verdict")
    )
