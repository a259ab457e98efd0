"""Remove boilerplate lines shared by many sites, such as cookie notices and license footers.

Each line is scored by the number of distinct sites it appears on, regardless of its frequency per
site. The count is estimated with HyperLogLog sketches, which are merged before the shuffle and have
bounded size. Lines whose estimate is within the error margin of the threshold are counted exactly.

Lines are split on ``\\n`` and trimmed of whitespace for comparison. Blank lines are always kept.
Each row is a separate document, even if its ID is null or duplicated. Null sites count as one site.
Null text stays null, long text is never truncated, and empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from defectlens.llm.rows import let, row_as_struct, with_row_key
from defectlens.operators.joins import lookup_join
from defectlens.sinks.scratch import materialize

MIN_SITES = 10

_SKETCH_BITS = 10
# Six times the relative standard error of a HyperLogLog estimate.
_SKETCH_ERROR_MARGIN = 6 * 1.04 / 2 ** (_SKETCH_BITS / 2)
_WHITESPACE_CHARS = " \t\n\v\f\r"


def strip_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
) -> DataFrame:
    """Return ``doc_id``, the cleaned ``text``, ``n_lines`` and ``n_removed`` for each document.

    A line is removed if it appears on at least ``min_sites`` sites. With ``keep_first``, it is kept
    in the document with the smallest ID, so that widely syndicated text is not lost entirely. Other
    input columns are ignored.
    """
    stripped = _strip_lines(
        docs.select("doc_id", "text", site_col), site_col, min_sites, keep_first
    )
    return stripped.select("row.doc_id", "text", "n_lines", "n_removed")


def drop_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    min_sites: int = MIN_SITES,
    keep_first: bool = False,
) -> DataFrame:
    """Strip boilerplate and drop rows that become blank as a result, preserving all columns."""
    stripped = _strip_lines(docs, site_col, min_sites, keep_first)
    filtered = stripped.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return filtered.select(
        F.col("row").withField("text", F.col("text")).alias("row")
    ).select("row.*")


def find_boilerplate_lines(lines: DataFrame, min_sites: int) -> DataFrame:
    """Return ``line_hash`` and ``first_row`` for lines found on at least ``min_sites`` sites.

    ``lines`` must have the columns ``line_hash``, ``site`` and ``row_key``.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("site"), _SKETCH_BITS)
    approx_counts = lines.groupBy("line_hash").agg(
        F.hll_sketch_estimate(sketch).alias("estimate"),
        F.min("row_key").alias("first_row"),
    )
    margin = 1 + _SKETCH_ERROR_MARGIN * min_sites
    candidates = materialize(
        approx_counts.where(F.col("estimate") >= min_sites - margin), "likely-lines"
    )
    exceeds_margin = F.col("estimate") > min_sites + margin
    exact_counts = (
        lookup_join(lines, candidates.where(~exceeds_margin), ["line_hash"], "inner")
        .groupBy("line_hash", "first_row")
        .agg(F.count_distinct(F.struct("site")).alias("sites"))
    )
    confirmed = exact_counts.where(F.col("sites") >= min_sites).drop("sites")
    return candidates.where(exceeds_margin).drop("estimate").unionByName(confirmed)


def _strip_lines(
    docs: DataFrame, site_col: str, min_sites: int, keep_first: bool
) -> DataFrame:
    rows = with_row_key(docs.select(row_as_struct()), "row.doc_id", "row.text")
    line_array = F.split("row.text", "\n")
    exploded = rows.select(
        "row_key",
        F.col("row")[site_col].alias("site"),
        F.posexplode(line_array).alias("number", "line"),
    )
    line_hash = F.unhex(F.md5(F.btrim("line", F.lit(_WHITESPACE_CHARS))))
    hashed = exploded.where(F.col("line").rlike(r"\S")).withColumn(
        "line_hash", line_hash
    )
    lines = materialize(hashed.drop("line"), "lines")

    boilerplate = materialize(find_boilerplate_lines(lines, min_sites), "boilerplate")
    lines_to_remove = lookup_join(lines, boilerplate, ["line_hash"], "inner")
    if keep_first:
        lines_to_remove = lines_to_remove.where(F.col("row_key") != F.col("first_row"))
    removals = lines_to_remove.groupBy("row_key").agg(
        F.collect_list("number").alias("removed")
    )
    cleaned_text = let(
        line_array, lambda all_lines: _drop_lines_at(all_lines, F.col("removed"))
    )
    return rows.join(removals, "row_key", "left").select(
        "row",
        F.when(F.col("removed").isNull(), F.col("row.text"))
        .otherwise(cleaned_text)
        .alias("text"),
        F.coalesce(F.array_size(line_array), F.lit(0)).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("removed"), F.lit(0)).cast("long").alias("n_removed"),
    )


def _drop_lines_at(lines: Column, indices: Column) -> Column:
    remaining_indices = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), indices)
    return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")
