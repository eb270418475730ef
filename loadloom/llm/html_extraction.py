"""Main-text extraction using per-host voting on content paths.

Pages on a host share templates. Each page scores its containers and votes for the normalised tag-class path of the
best one; Spark aggregates the votes per host; then every page is re-extracted at its host's winning path. This
corrects pages where a long sidebar or notice outscores a short article. The same aggregation detects boilerplate
boxes (small blocks inside articles whose text repeats across pages), regardless of their class or id.
"""

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from loadloom.llm.html_page import Page
from loadloom.llm.tasks import make_arrow_udf, sanitise_text
from loadloom.operators.skew import lookup_side
from loadloom.runtime import materialize

# A page has one entry per container path and one per box in those containers; ``box`` is the hash of the box's text.
# ``vote`` is a hash identifying the article. It is set only for the page's best container and the boxes in it.
_HASH_FIELDS = dict.fromkeys(("path", "box", "vote"), pa.int64())
_PATH_VOTES_TYPE = pa.list_(
    pa.struct({"readable_path": pa.string(), "has_text": pa.bool_()} | _HASH_FIELDS)
)
_NO_BOX = -1
_MIN_VOTES = 2
_ARTICLES_PER_BOILERPLATE_TEXT = 3


def extract_host(url: Column | str) -> Column:
    """Return the lowercase host of a URL without user info or port, or null if there is none."""
    host = F.regexp_extract(
        url,
        r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/]*\]|[^/?#:\s]*)",
        1,
    )
    return F.nullif(F.lower(host), F.lit(""))


def vote_on_paths(pages: DataFrame, min_votes: int = _MIN_VOTES) -> DataFrame:
    """Return ``(host, path, box, readable_path, pages, votes, wins)`` for the paths selected from ``pages(url, html)``.

    A path gets one vote per distinct text, so neither duplicate pages nor a notice that outscores many articles can
    win by repetition. Content paths need at least ``min_votes`` and have ``wins`` set. The other rows are boilerplate
    boxes: a text, hashed in ``box``, that is a small part of at least three articles at the same path. These articles
    are deduplicated by longest line, so republishing under new titles does not create false positives. Pages without
    a host or any text do not vote. No text is shuffled, and the hashes are partially aggregated in each task.
    """
    return _select_content_paths(_extract_path_votes(pages), min_votes)


def extract_main_text(
    pages: DataFrame, selected_paths: DataFrame | None = None
) -> DataFrame:
    """Add ``text``: the article in each page's full ``html``, as one line per block with whitespace collapsed.

    ``selected_paths`` is the output of :func:`vote_on_paths`, computed from ``pages`` by default. Each page uses its
    host's top-ranked content path at which it has text. Paths are ranked by votes per page containing the path, so
    each template can have its own; ties go to more votes, then the smaller hash. If all matching paths are empty, so
    is the text. A page with no matching path or no host falls back to its own best container. Boilerplate boxes are
    removed only if together they are a small part of the article. Null or empty HTML gives empty text, and malformed
    HTML is parsed on a best-effort basis. Other columns pass through; an existing ``text`` column is replaced.

    Each page looks up its own paths, so a host may have any number of content paths. If few pages need overrides,
    the overrides are broadcast and no page is shuffled; otherwise pages are partitioned by host and content hash.
    """
    path_votes = _extract_path_votes(pages)
    if selected_paths is None:
        path_votes = materialize(path_votes)
        selected_paths = _select_content_paths(path_votes)
    keyed_pages = pages.drop("text").select(*_page_key(), F.struct("*").alias("row"))
    joined_df = keyed_pages.join(
        _build_lookup(_compute_page_overrides(path_votes, selected_paths)),
        ["host", "page"],
        "left",
    )
    return joined_df.select(
        "row.*",
        F.arrow_udf(_extract_text_batch, "string")(
            sanitise_text("row.html"), "verdict"
        ).alias("text"),
    )


def _page_key() -> tuple[Column, Column]:
    """Return the page join key. No id is needed, as pages with the same host and HTML get the same override."""
    return extract_host("url").alias("host"), F.xxhash64("html").alias("page")


def _build_lookup(df: DataFrame) -> DataFrame:
    materialized_df = materialize(df)
    return lookup_side(materialized_df) or materialized_df.limit(0)


def _extract_path_votes(pages: DataFrame) -> DataFrame:
    votes_udf = make_arrow_udf(
        pages.sparkSession,
        _compute_batch_votes,
        from_arrow_type(_PATH_VOTES_TYPE).simpleString(),
    )
    pages_with_host = pages.select(*_page_key(), "html").where(
        F.col("host").isNotNull()
    )
    return pages_with_host.select(
        "host", "page", F.inline_outer(votes_udf(sanitise_text("html")))
    )


def _select_content_paths(
    path_votes: DataFrame, min_votes: int = _MIN_VOTES
) -> DataFrame:
    vote_counts = (
        path_votes.where("has_text")
        .groupBy("host", "path", "box")
        .agg(
            F.max("readable_path").alias("readable_path"),
            F.count("*").alias("pages"),
            F.count_distinct("vote").alias("votes"),
        )
    )
    is_container = F.col("box") == _NO_BOX
    required_votes = F.when(is_container, max(min_votes, 1)).otherwise(
        _ARTICLES_PER_BOILERPLATE_TEXT
    )
    return vote_counts.where(F.col("votes") >= required_votes).withColumn(
        "wins", is_container
    )


def _compute_page_overrides(
    path_votes: DataFrame, selected_paths: DataFrame
) -> DataFrame:
    """Return ``(host, page, verdict)`` for pages that have boilerplate boxes or did not vote for their top path."""
    page_paths = path_votes.select(
        "host", "page", "path", "box", F.col("vote").isNull().alias("overrules")
    )
    matches = page_paths.join(
        _build_lookup(selected_paths.drop("readable_path")), ["host", "path", "box"]
    )
    is_content_path = F.col("wins")
    votes = F.col("votes")
    sort_key = F.struct(
        (-votes / F.col("pages")).alias("share"),
        (-votes).alias("votes"),
        "path",
        "overrules",
    )
    matches_by_page = matches.groupBy("host", "page").agg(
        F.sort_array(F.collect_set(F.when(is_content_path, sort_key))).alias("won"),
        F.collect_set(F.when(~is_content_path, F.col("path"))).alias("standing"),
    )
    overrides = matches_by_page.where(
        F.get("won", 0)["overrules"] | (F.size("standing") > 0)
    )
    return overrides.select(
        "host",
        "page",
        F.struct(F.col("won.path").alias("paths"), "standing").alias("verdict"),
    )


def _compute_batch_votes(sources: pa.Array) -> pa.Array:
    return pa.array(
        [_compute_page_votes(Page(source.as_py())) for source in sources],
        _PATH_VOTES_TYPE,
    )


def _compute_page_votes(page: Page) -> list[dict]:
    best = page.best_container()
    text = page.text_at(best.path)
    entries = {
        (container.path, _NO_BOX): {"has_text": False} for container in page.containers
    }
    if text:
        entries |= {
            (container.path, _NO_BOX): {"has_text": True}
            for container in page.containers
            if container.score
        }
        entries[best.path, _NO_BOX] = {
            "has_text": True,
            "vote": _hash_text(text),
            "readable_path": best.readable_path(),
        }
    article_hash = _hash_text(max(text.split("\n"), key=len))
    for parent_path, path, box_text in page.boxes():
        entries[path, _hash_text(box_text)] = {
            "has_text": True,
            "vote": article_hash if parent_path == best.path else None,
        }
    return [
        {"path": path, "box": box_hash, **entry}
        for (path, box_hash), entry in entries.items()
    ]


def _hash_text(text: str) -> int:
    return xxhash.xxh3_64_intdigest(text) >> 1


def _extract_text_batch(sources: pa.Array, verdicts: pa.Array) -> pa.Array:
    texts = []
    for source, content_paths, boilerplate_paths in zip(
        sources, *(field.to_pylist() for field in verdicts.flatten()), strict=True
    ):
        page = Page(source.as_py())
        paths, excluded_paths = content_paths or [page.best_container().path], set(
            boilerplate_paths or ()
        )
        texts.append(
            next(
                filter(None, (page.text_at(path, excluded_paths) for path in paths)), ""
            )
        )
    return pa.array(texts, pa.string())
