"""Remove boilerplate: lines that appear on too large a fraction of a site's pages.

Only line hashes are counted, with partial aggregation before the shuffle, so a skewed host or a
very common line costs one row per task. Texts are never partitioned by host, and are not shuffled
at all as long as the boilerplate is small enough to broadcast.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskgauge.llm.bounded import broadcast_if_small, can_broadcast
from riskgauge.runtime import materialize, create_temp_dir

MAX_RATIO = 0.01
MIN_PAGES = 5
# Maximum size of a site's broadcast boilerplate list, which is searched for every line of a page.
MAX_LISTED_LINES = 1_000

_WHITE_SPACE = " \t\v\f\r"


def strip_boilerplate(
    documents: DataFrame,
    host: Column,
    max_ratio: float = MAX_RATIO,
    min_pages: int = MIN_PAGES,
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove lines from ``text`` that appear on more than ``max_ratio`` of their host's pages.

    A line must also appear on at least ``min_pages`` pages, so that small sites do not lose all
    their content. Texts are split on line feeds and lines are trimmed for comparison; blank lines
    are always kept. Each row counts as a page. With ``copies_count_once``, identical texts within
    a host count as one, so that duplicated pages are not classified as boilerplate.

    Returns all rows and columns, with ``n_lines`` and ``n_dropped_lines`` added or replaced. Null
    text stays null and has no lines, and text that is entirely boilerplate becomes empty. Pages
    with a null host form one site. Texts may be of any length, and empty input produces no rows.
    """
    page_col, site_col, dropped_col, lines_col, boilerplate_col = (
        _unique_column_name(documents, name)
        for name in ("page", "site", "dropped", "split", "listed")
    )
    content_hash = F.xxhash64(F.xxhash64(host), "text").alias("content")
    join_keys = {page_col: F.struct("doc_id", content_hash), site_col: F.xxhash64(host)}
    keyed = documents.withColumns(join_keys)
    lines = F.split("text", "\n")
    hashed = keyed.select(page_col, site_col, F.transform(lines, _line_hash)).toDF(
        "page", "site", "lines"
    )
    with create_temp_dir(documents.sparkSession, "lines") as temp_dir:
        pages = materialize(hashed, "line-hashes", temp_dir)
        pages_to_count = pages.select("page.content", "site", "lines")
        pages_to_count = (
            pages_to_count.distinct() if copies_count_once else pages_to_count
        )
        frequent_lines = _find_frequent_lines(
            pages_to_count, max_ratio, min_pages, temp_dir
        )
        boilerplate = materialize(frequent_lines, "boilerplate")
        if _can_broadcast_line_lists(boilerplate):
            lines_by_site = (
                boilerplate.groupBy("site")
                .agg(F.collect_list("line"))
                .toDF(site_col, boilerplate_col)
            )
            joined = keyed.join(
                F.broadcast(lines_by_site), site_col, "left"
            ).withColumn(lines_col, lines)
            joined = joined.withColumn(
                dropped_col,
                _find_listed_positions(F.col(lines_col), F.col(boilerplate_col)),
            )
        else:
            dropped_positions = materialize(
                _positions_by_page(pages, boilerplate), "dropped-lines"
            )
            joined = keyed.join(
                dropped_positions.toDF(page_col, dropped_col), page_col, "left"
            ).withColumn(lines_col, lines)
    kept_positions = F.array_except(
        F.sequence(F.lit(0), F.array_size(lines_col) - 1), dropped_col
    )
    cleaned_text = F.array_join(
        F.transform(kept_positions, lambda position: F.col(lines_col)[position]), "\n"
    )
    output_cols = {
        "text": F.when(F.array_size(dropped_col) > 0, cleaned_text).otherwise(
            F.col("text")
        ),
        "n_lines": F.coalesce(F.array_size(lines_col), F.lit(0)).cast("bigint"),
        "n_dropped_lines": F.coalesce(F.array_size(dropped_col), F.lit(0)).cast(
            "bigint"
        ),
    }
    return joined.withColumns(output_cols).drop(
        page_col, site_col, dropped_col, lines_col, boilerplate_col
    )


def _can_broadcast_line_lists(boilerplate: DataFrame) -> bool:
    max_per_site, total = (
        boilerplate.groupBy("site").count().agg(F.max("count"), F.sum("count")).first()
    )
    return (max_per_site or 0) <= MAX_LISTED_LINES and can_broadcast(total or 0)


def _find_listed_positions(lines: Column, boilerplate_hashes: Column) -> Column:
    def position_if_boilerplate(line: Column, position: Column) -> Column:
        return F.when(F.array_contains(boilerplate_hashes, _line_hash(line)), position)

    return F.array_compact(F.transform(lines, position_if_boilerplate))


def _positions_by_page(pages: DataFrame, boilerplate: DataFrame) -> DataFrame:
    return (
        pages.select("page", "site", F.posexplode("lines").alias("position", "line"))
        .join(broadcast_if_small(boilerplate), ["site", "line"], "left_semi")
        .groupBy("page")
        .agg(F.collect_set("position").alias("positions"))
    )


def _find_frequent_lines(
    pages: DataFrame, max_ratio: float, min_pages: int, temp_dir: str
) -> DataFrame:
    page_counts = pages.groupBy("site").agg(F.count("*").alias("site_pages"))
    return (
        pages.select("site", F.explode(F.array_distinct("lines")).alias("line"))
        .dropna()
        .groupBy("site", "line")
        .agg(F.count("*").alias("line_pages"))
        .filter(F.col("line_pages") >= min_pages)
        .join(
            broadcast_if_small(materialize(page_counts, "site-pages", temp_dir)), "site"
        )
        .filter(F.col("line_pages") / F.col("site_pages") > max_ratio)
        .select("site", "line")
    )


def _line_hash(line: Column) -> Column:
    trimmed = F.btrim(line, F.lit(_WHITE_SPACE))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def _unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name
